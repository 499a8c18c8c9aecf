-- Second delivery merged into the first-batch warehouse by type-1 upserts:
-- regions keep their ids (new names get the next ids in name order), resolved
-- stores overwrite or insert, resolved sales overwrite or insert; nothing is deleted.
, b_regions AS (
    SELECT DISTINCT trim(region, ' ') AS region, CAST(population AS BIGINT) AS population,
           CAST(round(avg_income, 2) AS DECIMAL(10,2)) AS avg_income
    FROM regions_case_updates
    WHERE region IS NOT NULL AND population > 0 AND avg_income >= 0
),
dim_regions2 AS (
    SELECT d.region_id, d.region,
           coalesce(b.population, d.population) AS population,
           coalesce(b.avg_income, d.avg_income) AS avg_income
    FROM dim_regions d LEFT JOIN b_regions b ON b.region = d.region
    UNION ALL
    SELECT CAST((SELECT max(region_id) FROM dim_regions) + row_number() OVER (ORDER BY region) AS INTEGER),
           region, population, avg_income
    FROM b_regions WHERE region NOT IN (SELECT region FROM dim_regions)
),
b_stores AS (
    SELECT DISTINCT CAST(store_id AS BIGINT) AS store_id, trim(city, ' ') AS city, trim(region, ' ') AS region,
           CAST(opening_date AS DATE) AS opening_date
    FROM stores_case_updates WHERE store_id IS NOT NULL AND region IS NOT NULL
),
b_stores_resolved AS (
    SELECT s.store_id, s.city, r.region_id, s.opening_date FROM b_stores s JOIN dim_regions2 r ON s.region = r.region
),
dim_stores2 AS (
    SELECT * FROM dim_stores WHERE store_id NOT IN (SELECT store_id FROM b_stores_resolved)
    UNION ALL
    SELECT * FROM b_stores_resolved
),
b_sales AS (
    SELECT DISTINCT CAST(store_id AS BIGINT) AS store_id, CAST(date AS DATE) AS date_id,
           CAST(round(revenue, 2) AS DECIMAL(12,2)) AS revenue, CAST(transactions AS INTEGER) AS transactions
    FROM sales_case_updates WHERE revenue >= 0 AND transactions >= 0
),
b_sales_resolved AS (
    SELECT * FROM b_sales
    WHERE store_id IN (SELECT store_id FROM dim_stores2) AND date_id IN (SELECT date_id FROM dim_date)
),
fact2 AS (
    SELECT f.* FROM fact f
    WHERE NOT EXISTS (SELECT 1 FROM b_sales_resolved b WHERE b.store_id = f.store_id AND b.date_id = f.date_id)
    UNION ALL
    SELECT * FROM b_sales_resolved
),
star2 AS (
    SELECT f.store_id, f.date_id, f.revenue, f.transactions, dr.region
    FROM fact2 f JOIN dim_stores2 ds ON f.store_id = ds.store_id JOIN dim_regions2 dr ON ds.region_id = dr.region_id
)
