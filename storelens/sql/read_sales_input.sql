-- reads: none
SELECT store_id, date, revenue, transactions FROM sales_case
