SELECT region,
       CAST(isodow(date_id) AS INTEGER) AS weekday,
       CAST(avg(revenue) AS DOUBLE) AS avg_revenue,
       avg(transactions) AS avg_transactions,
       CASE WHEN sum(transactions) <> 0 THEN CAST(sum(revenue) AS DOUBLE) / sum(transactions) END AS avg_check,
       CAST(count(*) AS BIGINT) AS n_rows
FROM star90
GROUP BY 1, 2
