, ci AS (
    SELECT region,
           avg(aov) AS avg_check,
           avg(aov) - 1.96 * stddev_samp(aov) / sqrt(count(*)) AS ci_lower,
           avg(aov) + 1.96 * stddev_samp(aov) / sqrt(count(*)) AS ci_upper
    FROM star90 GROUP BY region
),
ranked AS (
    SELECT *,
           row_number() OVER (ORDER BY avg_check DESC, region) AS r_high,
           row_number() OVER (ORDER BY avg_check ASC, region) AS r_low
    FROM ci WHERE avg_check IS NOT NULL
)
SELECT 'highest' AS side, CAST(r_high AS INTEGER) AS rank, region, avg_check, ci_lower, ci_upper FROM ranked WHERE r_high <= 10
UNION ALL
SELECT 'lowest' AS side, CAST(r_low AS INTEGER) AS rank, region, avg_check, ci_lower, ci_upper FROM ranked WHERE r_low <= 10
