SELECT store_id, city, region, opening_date FROM clean_stores
