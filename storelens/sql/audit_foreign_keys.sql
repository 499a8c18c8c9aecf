SELECT 'stores' AS child_table, 'region' AS child_column, 'regions' AS parent_table,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT region) AS BIGINT) AS orphan_values
FROM clean_stores WHERE region IS NOT NULL AND region NOT IN (SELECT region FROM clean_regions)
UNION ALL
SELECT 'sales', 'store_id', 'stores', CAST(count(*) AS BIGINT), CAST(count(DISTINCT store_id) AS BIGINT)
FROM clean_sales WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM clean_stores)
UNION ALL
SELECT 'sales', 'date', 'dim_date', CAST(count(*) AS BIGINT), CAST(count(DISTINCT date) AS BIGINT)
FROM clean_sales WHERE date IS NOT NULL AND date NOT IN (SELECT date_id FROM dim_date)
