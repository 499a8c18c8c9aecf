, ages AS (
    SELECT *, CAST(date_trunc('month', date_id) AS DATE) AS sales_month,
           (year(date_id) - year(opening_date)) * 12 + month(date_id) - month(opening_date) AS age
    FROM star
),
norms AS (
    SELECT region_group, sales_month, CAST(sum(revenue) AS DOUBLE) / count(*) AS norm
    FROM ages WHERE opening_date IS NULL OR age >= 12 GROUP BY 1, 2
),
months AS (
    SELECT region_group, store_id, sales_month, age, CAST(sum(revenue) AS DOUBLE) / count(*) AS mean
    FROM ages WHERE opening_date >= (SELECT min(date_id) FROM fact) AND age >= 0 GROUP BY 1, 2, 3, 4
),
stores AS (
    SELECT region_group, store_id, min(age) FILTER (mean >= norm) AS reached_at, max(age) AS last_age
    FROM months LEFT JOIN norms USING (region_group, sales_month) GROUP BY 1, 2
),
steps AS (
    SELECT g.region_group, a.age, count(*) FILTER (coalesce(reached_at, last_age) >= a.age) AS at_risk, count(*) FILTER (reached_at = a.age) AS reached
    FROM (SELECT region_group, max(coalesce(reached_at, last_age)) AS top FROM stores GROUP BY 1) g
    JOIN (SELECT unnest(range(0, 200)) AS age) a ON a.age <= g.top
    JOIN stores s ON s.region_group = g.region_group
    GROUP BY 1, 2
)
SELECT region_group, CAST(age AS INTEGER) AS age_months, at_risk, reached,
       1 - product(1 - reached / at_risk) OVER (PARTITION BY region_group ORDER BY age) AS share_reached
FROM steps
