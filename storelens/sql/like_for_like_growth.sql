, periods AS (
    SELECT window_90_start AS now_first, anchor AS now_last,
           CAST(window_90_start - INTERVAL 1 YEAR AS DATE) AS before_first, CAST(anchor - INTERVAL 1 YEAR AS DATE) AS before_last
    FROM anchor
),
comparable AS (
    SELECT region, store_id,
           avg(CAST(revenue AS DOUBLE)) FILTER (date_id BETWEEN now_first AND now_last) AS now,
           avg(CAST(revenue AS DOUBLE)) FILTER (date_id BETWEEN before_first AND before_last) AS before
    FROM star CROSS JOIN periods
    WHERE opening_date IS NULL OR opening_date <= before_first
    GROUP BY 1, 2
),
regions AS (
    SELECT region, count(*) AS stores_count, avg(now) AS avg_now, avg(before) AS avg_before, avg(now - before) AS avg_change,
           stddev_samp(now - before) / sqrt(count(*)) AS std_error
    FROM comparable WHERE now IS NOT NULL AND before IS NOT NULL
    GROUP BY 1
)
SELECT region, stores_count, avg_now, avg_before,
       CASE WHEN avg_before <> 0 THEN avg_now / avg_before - 1 END AS growth,
       avg_change, std_error, avg_change - 1.96 * std_error AS ci_lower, avg_change + 1.96 * std_error AS ci_upper
FROM regions
