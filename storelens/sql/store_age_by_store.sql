SELECT s.store_id, s.opening_date,
       CASE WHEN s.opening_date >= a.window_year_start THEN 'new' ELSE 'old' END AS store_age
FROM dim_stores s CROSS JOIN anchor a
