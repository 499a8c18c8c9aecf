, raw_regions AS (SELECT region AS k1, NULL AS k2 FROM regions_case),
raw_stores AS (SELECT CAST(store_id AS VARCHAR) AS k1, NULL AS k2 FROM stores_case),
raw_sales AS (SELECT CAST(store_id AS VARCHAR) AS k1, CAST(date AS VARCHAR) AS k2 FROM sales_case),
c_regions AS (SELECT region AS k1, NULL AS k2 FROM clean_regions),
c_stores AS (SELECT CAST(store_id AS VARCHAR) AS k1, NULL AS k2 FROM clean_stores),
c_sales AS (SELECT CAST(store_id AS VARCHAR) AS k1, CAST(date AS VARCHAR) AS k2 FROM clean_sales),
keyed AS (
    SELECT 'regions' AS table_name, 'raw' AS layer, k1, k2, k1 IS NULL AS has_null FROM raw_regions
    UNION ALL SELECT 'regions', 'clean', k1, k2, k1 IS NULL FROM c_regions
    UNION ALL SELECT 'stores', 'raw', k1, k2, k1 IS NULL FROM raw_stores
    UNION ALL SELECT 'stores', 'clean', k1, k2, k1 IS NULL FROM c_stores
    UNION ALL SELECT 'sales', 'raw', k1, k2, k1 IS NULL OR k2 IS NULL FROM raw_sales
    UNION ALL SELECT 'sales', 'clean', k1, k2, k1 IS NULL OR k2 IS NULL FROM c_sales
),
grouped AS (
    SELECT table_name, layer, has_null, count(*) AS n FROM keyed GROUP BY table_name, layer, k1, k2, has_null
)
SELECT table_name, layer,
       CAST(coalesce(sum(n) FILTER (WHERE has_null), 0) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE NOT has_null AND n > 1) AS BIGINT) AS duplicate_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT has_null AND n > 1), 0) AS BIGINT) AS surplus_rows
FROM grouped GROUP BY table_name, layer
