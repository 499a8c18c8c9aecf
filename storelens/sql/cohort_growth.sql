, cohort AS (
    SELECT region,
           CAST(date_trunc('month', opening_date) AS DATE) AS cohort_month,
           CAST(date_trunc('month', date_id) AS DATE) AS sales_month,
           CAST(avg(revenue) AS DOUBLE) AS avg_revenue
    FROM staryear
    GROUP BY 1, 2, 3
)
SELECT c.region, c.cohort_month, c.sales_month,
       CAST((year(c.sales_month) - year(c.cohort_month)) * 12 + month(c.sales_month) - month(c.cohort_month) AS INTEGER)
           AS months_since_opening,
       c.avg_revenue,
       CASE WHEN p.avg_revenue <> 0 THEN c.avg_revenue / p.avg_revenue - 1 END AS growth
FROM cohort c
LEFT JOIN cohort p
  ON p.region = c.region AND p.cohort_month = c.cohort_month
 AND p.sales_month = CAST(c.sales_month - INTERVAL 1 MONTH AS DATE)
WHERE c.cohort_month IS NOT NULL AND c.sales_month >= c.cohort_month
