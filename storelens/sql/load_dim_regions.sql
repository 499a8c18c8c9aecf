SELECT region_id, region, population, avg_income FROM dim_regions
