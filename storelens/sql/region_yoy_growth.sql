, rm AS (
    SELECT region, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
           CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue, CAST(sum(transactions) AS BIGINT) AS total_transactions
    FROM star GROUP BY 1, 2, 3
)
SELECT c.region, c.year, c.month, c.total_revenue, c.total_transactions,
       CASE WHEN p.total_revenue <> 0 THEN CAST(c.total_revenue AS DOUBLE) / CAST(p.total_revenue AS DOUBLE) - 1 END
           AS revenue_growth,
       CASE WHEN p.total_transactions <> 0 THEN CAST(c.total_transactions AS DOUBLE) / p.total_transactions - 1 END
           AS transactions_growth
FROM rm c LEFT JOIN rm p ON p.region = c.region AND p.year = c.year - 1 AND p.month = c.month
