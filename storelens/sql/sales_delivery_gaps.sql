, spans AS (
    SELECT store_id, min(date_id) AS first_day, max(date_id) AS last_day FROM fact GROUP BY 1
),
open_days AS (SELECT DISTINCT store_id, isodow(date_id) AS weekday FROM fact),
expected AS (
    SELECT s.store_id, d.date_id
    FROM spans s JOIN dim_date d ON d.date_id BETWEEN s.first_day AND s.last_day
    JOIN open_days o ON o.store_id = s.store_id AND o.weekday = isodow(d.date_id)
),
days AS (
    SELECT e.store_id, e.date_id, f.store_id IS NULL AS missing,
           count(f.store_id) OVER (PARTITION BY e.store_id ORDER BY e.date_id) AS sold_before
    FROM expected e LEFT JOIN fact f ON f.store_id = e.store_id AND f.date_id = e.date_id
),
raw_days AS (SELECT DISTINCT store_id, CAST(date AS DATE) AS date_id FROM sales_case)
SELECT d.store_id, min(d.date_id) AS gap_start, max(d.date_id) AS gap_end, count(*) AS missing_days, count(r.store_id) AS rejected_days
FROM days d LEFT JOIN raw_days r ON r.store_id = d.store_id AND r.date_id = d.date_id
WHERE d.missing
GROUP BY d.store_id, d.sold_before
