-- reads: none
SELECT 'sales' AS table_name, 'revenue_nonneg' AS rule, CAST(count(*) FILTER (WHERE revenue < 0) AS BIGINT) AS violations FROM sales_case
UNION ALL
SELECT 'sales', 'transactions_nonneg', CAST(count(*) FILTER (WHERE transactions < 0) AS BIGINT) FROM sales_case
