, ci AS (
    SELECT region, avg(aov) - 1.96 * stddev_samp(aov) / sqrt(count(*)) AS ci_lower
    FROM star90 GROUP BY region
),
per_store AS (
    SELECT s.store_id, s.region, c.ci_lower AS region_ci_lower,
           avg(s.aov) AS store_avg_check,
           count(s.aov) AS days_with_aov,
           count(*) FILTER (WHERE s.aov < c.ci_lower) AS days_below
    FROM star90 s JOIN ci c ON s.region = c.region
    GROUP BY 1, 2, 3
)
SELECT store_id, region, store_avg_check, region_ci_lower,
       CAST(days_with_aov AS BIGINT) AS days_with_aov,
       CAST(days_below AS BIGINT) AS days_below,
       CAST(days_below AS DOUBLE) / days_with_aov AS share_below
FROM per_store
WHERE days_with_aov > 0 AND store_avg_check < region_ci_lower
