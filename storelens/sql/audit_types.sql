-- reads: none
SELECT 'regions' AS table_name, 'region' AS column_name,
       CAST(count(*) FILTER (WHERE length(region) > 255) AS BIGINT) AS violations FROM regions_case
UNION ALL SELECT 'stores', 'city', CAST(count(*) FILTER (WHERE length(city) > 255) AS BIGINT) FROM stores_case
UNION ALL SELECT 'stores', 'region', CAST(count(*) FILTER (WHERE length(region) > 255) AS BIGINT) FROM stores_case
UNION ALL SELECT 'regions', 'avg_income',
       CAST(count(*) FILTER (WHERE abs(CAST(avg_income AS DECIMAL(38,10))) >= 100000000
                              OR CAST(avg_income AS DECIMAL(38,10)) <> round(CAST(avg_income AS DECIMAL(38,10)), 2)) AS BIGINT)
       FROM regions_case
UNION ALL SELECT 'sales', 'revenue',
       CAST(count(*) FILTER (WHERE abs(CAST(revenue AS DECIMAL(38,10))) >= 10000000000
                              OR CAST(revenue AS DECIMAL(38,10)) <> round(CAST(revenue AS DECIMAL(38,10)), 2)) AS BIGINT)
       FROM sales_case
