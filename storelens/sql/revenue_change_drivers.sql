, periods AS (
    SELECT window_90_start AS now_first, anchor AS now_last,
           CAST(window_90_start - INTERVAL 1 YEAR AS DATE) AS before_first, CAST(anchor - INTERVAL 1 YEAR AS DATE) AS before_last
    FROM anchor
),
sides AS (
    SELECT region, store_id, revenue, transactions,
           date_id BETWEEN now_first AND now_last AS is_now, date_id BETWEEN before_first AND before_last AS is_before
    FROM star CROSS JOIN periods
),
totals AS (
    SELECT region,
           count(DISTINCT store_id) FILTER (is_now) AS s1, count(DISTINCT store_id) FILTER (is_before) AS s0,
           coalesce(sum(transactions) FILTER (is_now), 0) AS t1, coalesce(sum(transactions) FILTER (is_before), 0) AS t0,
           coalesce(sum(revenue) FILTER (is_now), 0) AS r1, coalesce(sum(revenue) FILTER (is_before), 0) AS r0
    FROM sides WHERE is_now OR is_before
    GROUP BY 1
),
means AS (
    SELECT *, least(s1, s0, t1, t0, r1, r0) > 0 AS split, CAST(r1 - r0 AS DOUBLE) AS change,
           CASE WHEN r1 = r0 THEN CAST(r1 AS DOUBLE) WHEN r1 > 0 AND r0 > 0 THEN CAST(r1 - r0 AS DOUBLE) / ln(CAST(r1 AS DOUBLE) / r0) END AS l,
           CASE WHEN (s1 = 0) <> (s0 = 0) THEN 's' WHEN (t1 = 0) <> (t0 = 0) THEN 't' ELSE 'r' END AS cause
    FROM totals
)
SELECT region, CAST(r0 AS DECIMAL(22,2)) AS revenue_before, CAST(r1 AS DECIMAL(22,2)) AS revenue_now,
       CASE WHEN split THEN l * ln(s1 / s0) WHEN cause = 's' THEN change ELSE 0 END AS stores_effect,
       CASE WHEN split THEN l * ln((t1 / s1) / (t0 / s0)) WHEN cause = 't' THEN change ELSE 0 END AS traffic_effect,
       CASE WHEN split THEN l * ln((CAST(r1 AS DOUBLE) / t1) / (CAST(r0 AS DOUBLE) / t0)) WHEN cause = 'r' THEN change ELSE 0 END AS check_effect
FROM means
