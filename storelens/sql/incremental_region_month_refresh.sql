-- reads: merged
SELECT region,
       CAST(year(date_id) AS INTEGER) AS year,
       CAST(month(date_id) AS INTEGER) AS month,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(transactions) AS BIGINT) AS total_transactions,
       CAST(count(DISTINCT store_id) AS INTEGER) AS stores_count
FROM star2
GROUP BY 1, 2, 3
