SELECT region, region_group,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(transactions) AS BIGINT) AS total_transactions,
       CASE WHEN sum(transactions) <> 0 THEN CAST(sum(revenue) AS DOUBLE) / sum(transactions) END AS avg_check
FROM star90
GROUP BY 1, 2
