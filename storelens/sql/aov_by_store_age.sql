SELECT region, store_age, avg(aov) AS avg_check, avg_income, population
FROM star90
GROUP BY region, store_age, avg_income, population
