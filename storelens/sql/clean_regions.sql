SELECT region, population, avg_income FROM clean_regions
