, store_month AS (
    SELECT store_id, region_group,
           CAST(date_trunc('month', date_id) AS DATE) AS sales_month,
           CAST((year(date_id) - year(opening_date)) * 12 + month(date_id) - month(opening_date) AS INTEGER) AS age_months,
           CAST(avg(revenue) AS DOUBLE) AS store_avg_revenue
    FROM star
    WHERE store_age = 'new' AND opening_date IS NOT NULL
      AND date_trunc('month', date_id) >= date_trunc('month', opening_date)
    GROUP BY 1, 2, 3, 4
),
peers AS (
    SELECT region_group, age_months, avg(store_avg_revenue) AS peer_avg_revenue, count(*) AS peer_count
    FROM store_month GROUP BY 1, 2
)
SELECT m.store_id, m.sales_month, m.region_group, m.age_months, m.store_avg_revenue,
       p.peer_avg_revenue, CAST(p.peer_count AS BIGINT) AS peer_count,
       CASE WHEN p.peer_avg_revenue <> 0 THEN m.store_avg_revenue / p.peer_avg_revenue END AS ratio
FROM store_month m JOIN peers p ON m.region_group = p.region_group AND m.age_months = p.age_months
