SELECT store_id, date_id, revenue, transactions, city, opening_date, region, population, avg_income FROM star
