, store_month AS (
    SELECT store_id, region_group, CAST(date_trunc('month', date_id) AS DATE) AS sales_month,
           (year(date_id) - year(opening_date)) * 12 + month(date_id) - month(opening_date) AS age_months,
           CAST(avg(revenue) AS DOUBLE) AS store_avg_revenue
    FROM star
    WHERE store_age = 'new' AND opening_date IS NOT NULL
      AND date_trunc('month', date_id) >= date_trunc('month', opening_date)
    GROUP BY 1, 2, 3, 4
),
base AS (
    SELECT region_group, CAST(date_trunc('month', date_id) AS DATE) AS sales_month, avg(revenue) AS base
    FROM star WHERE store_age = 'old' GROUP BY 1, 2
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
SELECT region_group, n_stores, n AS n_store_months, slope,
       CASE WHEN n - n_stores > 1 THEN sqrt(sum((y - slope * x) ** 2) / (n - n_stores - 1) / xx) END AS std_err,
       exp(slope) - 1 AS monthly_growth
FROM slopes JOIN centred USING (region_group)
GROUP BY region_group, n_stores, n, slope, xx
