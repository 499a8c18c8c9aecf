, others AS (
    SELECT store_id, date_id, CAST(revenue AS DOUBLE) AS revenue,
           CAST(sum(revenue) OVER (PARTITION BY region, date_id) - revenue AS DOUBLE) AS sum_others,
           count(*) OVER (PARTITION BY region, date_id) - 1 AS n_others
    FROM staryear
),
days AS (SELECT store_id, date_id, revenue / (sum_others / n_others) AS x FROM others WHERE n_others > 0 AND sum_others > 0),
sums AS (
    SELECT store_id, date_id, x, row_number() OVER o AS k, lead(date_id) OVER o AS next_day, sum(x) OVER o AS sum_k,
           count(*) OVER s AS n, avg(x) OVER s AS m, stddev_samp(x) OVER s AS sd, sum(x) OVER s AS total
    FROM days WINDOW s AS (PARTITION BY store_id), o AS (PARTITION BY store_id ORDER BY date_id)
),
peaks AS (
    SELECT *, CASE WHEN sd < 1e-9 THEN 0 ELSE (sum_k - k * m) / (sd * sqrt(n)) END AS strength
    FROM sums WHERE k < n
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY sum_k - k * m DESC, k) = 1
)
SELECT store_id, n AS days, strength, CASE WHEN strength > 1.224 THEN next_day END AS decline_start,
       CASE WHEN strength > 1.224 THEN sum_k / k END AS level_before,
       CASE WHEN strength > 1.224 THEN (total - sum_k) / (n - k) END AS level_after
FROM peaks
