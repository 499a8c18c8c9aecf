-- reads: none
SELECT region, population, avg_income FROM regions_case
