SELECT region, avg_income,
       CASE WHEN avg_income >= 45000 THEN 'Rich'
            WHEN avg_income <= 26000 THEN 'Depressed'
            ELSE 'Moderate' END AS region_group
FROM dim_regions
