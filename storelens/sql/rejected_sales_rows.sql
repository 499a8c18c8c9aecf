SELECT * FROM (
    SELECT s.store_id, s.date, s.revenue, s.transactions,
           CASE WHEN s.revenue IS NULL OR s.transactions IS NULL THEN 'null_value'
                WHEN s.revenue < 0 OR s.transactions < 0 THEN 'negative_value'
                WHEN s.store_id NOT IN (SELECT store_id FROM dim_stores) THEN 'unknown_store'
                WHEN s.date IS NULL OR s.date < DATE '2015-01-01' OR s.date > DATE '2030-12-31' THEN 'outside_calendar'
           END AS reason
    FROM sales_case s
) WHERE reason IS NOT NULL
