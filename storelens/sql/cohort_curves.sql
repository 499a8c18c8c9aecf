SELECT region_group,
       CAST(date_trunc('month', opening_date) AS DATE) AS cohort_month,
       CAST(date_trunc('month', date_id) AS DATE) AS sales_month,
       CAST(avg(revenue) AS DOUBLE) AS avg_revenue,
       CAST(count(*) AS BIGINT) AS n_rows
FROM staryear
GROUP BY 1, 2, 3
