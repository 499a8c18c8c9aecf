SELECT region,
       avg(aov) AS avg_check,
       stddev_samp(aov) / sqrt(count(*)) AS std_error,
       avg(aov) - 1.96 * stddev_samp(aov) / sqrt(count(*)) AS ci_lower,
       avg(aov) + 1.96 * stddev_samp(aov) / sqrt(count(*)) AS ci_upper
FROM star90
GROUP BY region
