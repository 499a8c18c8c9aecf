, not_null AS (
    SELECT 'regions' AS table_name, 'not_null.region' AS rule, count(*) FILTER (WHERE region IS NULL) AS violations FROM regions_case
    UNION ALL SELECT 'regions', 'not_null.population', count(*) FILTER (WHERE population IS NULL) FROM regions_case
    UNION ALL SELECT 'regions', 'not_null.avg_income', count(*) FILTER (WHERE avg_income IS NULL) FROM regions_case
    UNION ALL SELECT 'stores', 'not_null.store_id', count(*) FILTER (WHERE store_id IS NULL) FROM stores_case
    UNION ALL SELECT 'stores', 'not_null.city', count(*) FILTER (WHERE city IS NULL) FROM stores_case
    UNION ALL SELECT 'stores', 'not_null.region', count(*) FILTER (WHERE region IS NULL) FROM stores_case
    UNION ALL SELECT 'stores', 'not_null.opening_date', count(*) FILTER (WHERE opening_date IS NULL) FROM stores_case
    UNION ALL SELECT 'sales', 'not_null.store_id', count(*) FILTER (WHERE store_id IS NULL) FROM sales_case
    UNION ALL SELECT 'sales', 'not_null.date', count(*) FILTER (WHERE date IS NULL) FROM sales_case
    UNION ALL SELECT 'sales', 'not_null.revenue', count(*) FILTER (WHERE revenue IS NULL) FROM sales_case
    UNION ALL SELECT 'sales', 'not_null.transactions', count(*) FILTER (WHERE transactions IS NULL) FROM sales_case
),
keyed AS (
    SELECT 'regions' AS table_name, 'raw' AS layer, region AS k1, NULL AS k2, region IS NULL AS has_null FROM regions_case
    UNION ALL SELECT 'regions', 'clean', region, NULL, region IS NULL FROM clean_regions
    UNION ALL SELECT 'stores', 'raw', CAST(store_id AS VARCHAR), NULL, store_id IS NULL FROM stores_case
    UNION ALL SELECT 'stores', 'clean', CAST(store_id AS VARCHAR), NULL, store_id IS NULL FROM clean_stores
    UNION ALL SELECT 'sales', 'raw', CAST(store_id AS VARCHAR), CAST(date AS VARCHAR), store_id IS NULL OR date IS NULL FROM sales_case
    UNION ALL SELECT 'sales', 'clean', CAST(store_id AS VARCHAR), CAST(date AS VARCHAR), store_id IS NULL OR date IS NULL FROM clean_sales
),
key_groups AS (
    SELECT table_name, layer, has_null, count(*) AS n FROM keyed GROUP BY table_name, layer, k1, k2, has_null
),
key_rules AS (
    SELECT table_name, 'key_nulls.' || layer AS rule, coalesce(sum(n) FILTER (WHERE has_null), 0) AS violations
    FROM key_groups GROUP BY table_name, layer
    UNION ALL
    SELECT table_name, 'key_duplicates.' || layer, count(*) FILTER (WHERE NOT has_null AND n > 1)
    FROM key_groups GROUP BY table_name, layer
),
fk_rules AS (
    SELECT 'stores' AS table_name, 'foreign_key.region' AS rule, count(*) AS violations
    FROM clean_stores WHERE region IS NOT NULL AND region NOT IN (SELECT region FROM clean_regions)
    UNION ALL SELECT 'sales', 'foreign_key.store_id', count(*)
    FROM clean_sales WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM clean_stores)
    UNION ALL SELECT 'sales', 'foreign_key.date', count(*)
    FROM clean_sales WHERE date IS NOT NULL AND date NOT IN (SELECT date_id FROM dim_date)
),
value_rules AS (
    SELECT 'sales' AS table_name, 'revenue_nonneg' AS rule, count(*) FILTER (WHERE revenue < 0) AS violations FROM sales_case
    UNION ALL SELECT 'sales', 'transactions_nonneg', count(*) FILTER (WHERE transactions < 0) FROM sales_case
    UNION ALL SELECT 'regions', 'max_length.region', count(*) FILTER (WHERE length(region) > 255) FROM regions_case
    UNION ALL SELECT 'stores', 'max_length.city', count(*) FILTER (WHERE length(city) > 255) FROM stores_case
    UNION ALL SELECT 'stores', 'max_length.region', count(*) FILTER (WHERE length(region) > 255) FROM stores_case
    UNION ALL SELECT 'regions', 'precision.avg_income',
           count(*) FILTER (WHERE abs(CAST(avg_income AS DECIMAL(38,10))) >= 100000000
                            OR CAST(avg_income AS DECIMAL(38,10)) <> round(CAST(avg_income AS DECIMAL(38,10)), 2))
           FROM regions_case
    UNION ALL SELECT 'sales', 'precision.revenue',
           count(*) FILTER (WHERE abs(CAST(revenue AS DECIMAL(38,10))) >= 10000000000
                            OR CAST(revenue AS DECIMAL(38,10)) <> round(CAST(revenue AS DECIMAL(38,10)), 2))
           FROM sales_case
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
    SELECT * FROM not_null UNION ALL SELECT * FROM key_rules UNION ALL SELECT * FROM fk_rules
    UNION ALL SELECT * FROM value_rules)
