-- First-batch warehouse, built from the raw tables regions_case, stores_case and
-- sales_case: staging clean, dimensions with ids in name order, calendar, fact,
-- anchor and the star with its trailing windows.
WITH clean_regions AS (
    SELECT DISTINCT
        trim(region, ' ') AS region,
        CAST(population AS BIGINT) AS population,
        CAST(round(avg_income, 2) AS DECIMAL(10,2)) AS avg_income
    FROM regions_case
    WHERE region IS NOT NULL AND population > 0 AND avg_income >= 0
),
clean_stores AS (
    SELECT DISTINCT
        CAST(store_id AS BIGINT) AS store_id,
        trim(city, ' ') AS city,
        trim(region, ' ') AS region,
        CAST(opening_date AS DATE) AS opening_date
    FROM stores_case
    WHERE store_id IS NOT NULL AND region IS NOT NULL
),
clean_sales AS (
    SELECT DISTINCT
        CAST(store_id AS BIGINT) AS store_id,
        CAST(date AS DATE) AS date,
        CAST(round(revenue, 2) AS DECIMAL(12,2)) AS revenue,
        CAST(transactions AS INTEGER) AS transactions
    FROM sales_case
    WHERE revenue >= 0 AND transactions >= 0
),
dim_regions AS (
    SELECT CAST(row_number() OVER (ORDER BY region) AS INTEGER) AS region_id, region, population, avg_income
    FROM clean_regions
),
dim_stores AS (
    SELECT s.store_id, s.city, r.region_id, s.opening_date
    FROM clean_stores s JOIN dim_regions r ON s.region = r.region
),
dim_date AS (
    SELECT CAST(d AS DATE) AS date_id
    FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) t(d)
),
fact AS (
    SELECT s.store_id, s.date AS date_id, s.revenue, s.transactions
    FROM clean_sales s
    WHERE s.store_id IN (SELECT store_id FROM dim_stores)
      AND s.date IN (SELECT date_id FROM dim_date)
),
anchor AS (
    SELECT max(date_id) AS anchor,
           CAST(max(date_id) - INTERVAL 90 DAY AS DATE) AS window_90_start,
           CAST(max(date_id) - INTERVAL 1 YEAR AS DATE) AS window_year_start
    FROM fact
),
star AS (
    SELECT f.store_id, f.date_id, f.revenue, f.transactions, ds.city, ds.opening_date,
           dr.region, dr.population, dr.avg_income,
           CASE WHEN dr.avg_income >= 45000 THEN 'Rich'
                WHEN dr.avg_income <= 26000 THEN 'Depressed'
                ELSE 'Moderate' END AS region_group,
           CASE WHEN ds.opening_date >= a.window_year_start THEN 'new' ELSE 'old' END AS store_age,
           CASE WHEN f.transactions <> 0 THEN CAST(f.revenue AS DOUBLE) / f.transactions END AS aov,
           f.date_id >= a.window_90_start AS in_90,
           f.date_id >= a.window_year_start AS in_year
    FROM fact f
    JOIN dim_stores ds ON f.store_id = ds.store_id
    JOIN dim_regions dr ON ds.region_id = dr.region_id
    CROSS JOIN anchor a
),
star90 AS (SELECT * FROM star WHERE in_90),
staryear AS (SELECT * FROM star WHERE in_year)
