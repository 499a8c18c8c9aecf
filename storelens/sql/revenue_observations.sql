SELECT revenue, avg_income, store_age, region FROM star90
