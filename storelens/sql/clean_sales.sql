SELECT store_id, date, revenue, transactions FROM clean_sales
