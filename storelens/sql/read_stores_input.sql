-- reads: none
SELECT store_id, city, region, opening_date FROM stores_case
