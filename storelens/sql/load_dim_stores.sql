SELECT store_id, city, region_id, opening_date FROM dim_stores
