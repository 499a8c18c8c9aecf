SELECT store_id, date_id, revenue, transactions FROM fact
