SELECT 'regions' AS table_name, 'raw' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM regions_case
UNION ALL SELECT 'regions', 'clean', count(*) FROM clean_regions
UNION ALL SELECT 'regions', 'dim', count(*) FROM dim_regions
UNION ALL SELECT 'stores', 'raw', count(*) FROM stores_case
UNION ALL SELECT 'stores', 'clean', count(*) FROM clean_stores
UNION ALL SELECT 'stores', 'dim', count(*) FROM dim_stores
UNION ALL SELECT 'sales', 'raw', count(*) FROM sales_case
UNION ALL SELECT 'sales', 'passing_rules', count(*) FROM sales_case WHERE revenue >= 0 AND transactions >= 0
UNION ALL SELECT 'sales', 'clean', count(*) FROM clean_sales
UNION ALL SELECT 'sales', 'known_store', count(*) FROM clean_sales WHERE store_id IN (SELECT store_id FROM dim_stores)
UNION ALL SELECT 'sales', 'fact', count(*) FROM fact
