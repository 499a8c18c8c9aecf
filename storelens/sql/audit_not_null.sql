-- reads: none
SELECT 'regions' AS table_name, c AS column_name, CAST(v AS BIGINT) AS violations FROM (
    SELECT 'region' AS c, count(*) FILTER (WHERE region IS NULL) AS v FROM regions_case
    UNION ALL SELECT 'population', count(*) FILTER (WHERE population IS NULL) FROM regions_case
    UNION ALL SELECT 'avg_income', count(*) FILTER (WHERE avg_income IS NULL) FROM regions_case)
UNION ALL
SELECT 'stores', c, CAST(v AS BIGINT) FROM (
    SELECT 'store_id' AS c, count(*) FILTER (WHERE store_id IS NULL) AS v FROM stores_case
    UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL) FROM stores_case
    UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM stores_case
    UNION ALL SELECT 'opening_date', count(*) FILTER (WHERE opening_date IS NULL) FROM stores_case)
UNION ALL
SELECT 'sales', c, CAST(v AS BIGINT) FROM (
    SELECT 'store_id' AS c, count(*) FILTER (WHERE store_id IS NULL) AS v FROM sales_case
    UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM sales_case
    UNION ALL SELECT 'revenue', count(*) FILTER (WHERE revenue IS NULL) FROM sales_case
    UNION ALL SELECT 'transactions', count(*) FILTER (WHERE transactions IS NULL) FROM sales_case)
