-- Tries every pair of limits between the segments.
, bounds AS (
    SELECT DISTINCT avg_income AS low FROM dim_regions
),
divided AS (
    SELECT b.low AS b, c.low AS c, r.region, CASE WHEN avg_income < b.low THEN 1 WHEN avg_income < c.low THEN 2 ELSE 3 END AS segment,
           avg_income::DOUBLE AS x
    FROM bounds b JOIN bounds c ON b.low < c.low AND b.low > (SELECT min(low) FROM bounds) CROSS JOIN dim_regions r
),
costs AS (
    SELECT b, c, segment, count(*) AS n, var_pop(x) * count(*) AS cost FROM divided GROUP BY 1, 2, 3
),
best AS (
    SELECT b, c FROM costs GROUP BY 1, 2
    ORDER BY round(sum(cost), 3), sum(n) FILTER (segment = 1), sum(n) FILTER (segment = 2) LIMIT 1
),
segments AS (
    SELECT *, CASE WHEN avg_income < b THEN 1 WHEN avg_income < c THEN 2 ELSE 3 END AS segment FROM dim_regions, best
),
segment_star AS (
    SELECT star.* REPLACE (segment AS region_group) FROM star JOIN segments USING (region)
),
store_month AS (
    SELECT store_id, region_group, CAST(date_trunc('month', date_id) AS DATE) AS sales_month,
           (year(date_id) - year(opening_date)) * 12 + month(date_id) - month(opening_date) AS age_months,
           CAST(avg(revenue) AS DOUBLE) AS store_avg_revenue
    FROM segment_star
    WHERE store_age = 'new' AND opening_date IS NOT NULL
      AND date_trunc('month', date_id) >= date_trunc('month', opening_date)
    GROUP BY 1, 2, 3, 4
),
base AS (
    SELECT region_group, CAST(date_trunc('month', date_id) AS DATE) AS sales_month, avg(revenue) AS base
    FROM segment_star WHERE store_age = 'old' GROUP BY 1, 2
),
ratios AS (
    SELECT region_group, store_id, age_months AS x, ln(store_avg_revenue / base) AS y
    FROM store_month JOIN base USING (region_group, sales_month)
    WHERE store_avg_revenue > 0 AND base > 0
),
centred AS (
    SELECT region_group, store_id, x - avg(x) OVER (PARTITION BY region_group, store_id) AS x,
           y - avg(y) OVER (PARTITION BY region_group, store_id) AS y
    FROM ratios
),
slopes AS (
    SELECT region_group, count(DISTINCT store_id) AS n_stores, count(*) AS n, sum(x * x) AS xx,
           CASE WHEN sum(x * x) > 0 THEN sum(x * y) / sum(x * x) END AS slope
    FROM centred GROUP BY 1
)
, growth AS (
    SELECT region_group, n_stores, n AS n_store_months, slope,
           CASE WHEN n - n_stores > 1 THEN sqrt(sum((y - slope * x) ** 2) / (n - n_stores - 1) / xx) END AS std_err,
           exp(slope) - 1 AS monthly_growth
    FROM slopes JOIN centred USING (region_group)
    GROUP BY region_group, n_stores, n, slope, xx
)
SELECT CAST(segment AS INTEGER) AS segment, count(*) AS regions_count, min(avg_income) AS income_min, max(avg_income) AS income_max,
       coalesce(any_value(n_stores), 0) AS n_stores, coalesce(any_value(n_store_months), 0) AS n_store_months,
       any_value(slope) AS slope, any_value(std_err) AS std_err, any_value(monthly_growth) AS monthly_growth
FROM segments LEFT JOIN growth ON region_group = segment
GROUP BY segment
