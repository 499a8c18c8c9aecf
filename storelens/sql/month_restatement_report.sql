-- reads: merged
, old AS (
    SELECT region, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
           CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(transactions) AS BIGINT) AS transactions,
           CAST(count(DISTINCT store_id) AS INTEGER) AS stores
    FROM star GROUP BY 1, 2, 3
),
new AS (
    SELECT region, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
           CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(transactions) AS BIGINT) AS transactions,
           CAST(count(DISTINCT store_id) AS INTEGER) AS stores
    FROM star2 GROUP BY 1, 2, 3
)
SELECT region, year, month, old.revenue AS revenue_before, new.revenue AS revenue_after,
       CAST(coalesce(new.revenue, 0) - coalesce(old.revenue, 0) AS DECIMAL(18,2)) AS revenue_change,
       old.transactions AS transactions_before, new.transactions AS transactions_after,
       old.stores AS stores_before, new.stores AS stores_after
FROM old FULL JOIN new USING (region, year, month)
WHERE (old.revenue, old.transactions, old.stores) IS DISTINCT FROM (new.revenue, new.transactions, new.stores)
