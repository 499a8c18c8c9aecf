SELECT CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(transactions) AS BIGINT) AS total_transactions
FROM star90
