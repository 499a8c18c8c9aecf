, ci AS (
    SELECT region, avg(aov) AS region_avg_check,
           avg(aov) - 1.96 * stddev_samp(aov) / sqrt(count(*)) AS region_ci_lower
    FROM star90 GROUP BY region
),
region_traffic AS (
    SELECT region, avg(transactions) AS region_avg_transactions
    FROM star90 WHERE region_group = 'Rich' GROUP BY region
),
per_store AS (
    SELECT s.store_id, s.region, c.region_avg_check, c.region_ci_lower,
           avg(s.aov) AS store_avg_check,
           avg(s.transactions) AS store_avg_transactions,
           count(s.aov) AS days_with_aov,
           count(*) FILTER (WHERE s.aov < c.region_ci_lower) AS days_below
    FROM star90 s JOIN ci c ON s.region = c.region
    WHERE s.region_group = 'Rich'
    GROUP BY 1, 2, 3, 4
)
SELECT p.store_id, p.region, p.store_avg_check, p.region_avg_check, p.region_ci_lower,
       CASE WHEN p.region_avg_check <> 0 THEN p.store_avg_check / p.region_avg_check END AS check_ratio,
       CAST(p.store_avg_transactions AS DOUBLE) AS store_avg_transactions,
       CAST(t.region_avg_transactions AS DOUBLE) AS region_avg_transactions,
       CASE WHEN t.region_avg_transactions <> 0
            THEN p.store_avg_transactions / t.region_avg_transactions END AS traffic_ratio,
       p.store_avg_transactions < t.region_avg_transactions AS low_traffic,
       CAST(p.days_with_aov AS BIGINT) AS days_with_aov,
       CAST(p.days_below AS BIGINT) AS days_below,
       CAST(p.days_below AS DOUBLE) / p.days_with_aov AS share_below
FROM per_store p JOIN region_traffic t ON p.region = t.region
WHERE p.days_with_aov > 0 AND p.store_avg_check < p.region_ci_lower
