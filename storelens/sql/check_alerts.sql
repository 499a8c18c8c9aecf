, checks AS (
    SELECT store_id, date_id, CAST(revenue AS DOUBLE) / transactions AS c FROM fact WHERE transactions > 0
),
baselines AS (
    SELECT a.store_id, a.date_id, a.c AS avg_check, avg(b.c) AS expected_check, stddev_samp(b.c) AS baseline_sd
    FROM checks a JOIN checks b ON a.store_id = b.store_id AND a.date_id - b.date_id BETWEEN 1 AND 28
    GROUP BY 1, 2, 3 HAVING count(*) >= 14
)
SELECT * FROM baselines
WHERE abs(avg_check - expected_check) > 3 * baseline_sd AND abs(avg_check - expected_check) > 0.01
