SELECT region, population, avg_income,
       CAST(sum(revenue) AS DOUBLE) / population AS revenue_per_capita,
       CAST(sum(transactions) AS DOUBLE) / population AS transactions_per_capita,
       CASE WHEN avg_income <> 0 THEN CAST(sum(revenue) AS DOUBLE) / population / CAST(avg_income AS DOUBLE) END AS income_share
FROM star90
GROUP BY region, population, avg_income
