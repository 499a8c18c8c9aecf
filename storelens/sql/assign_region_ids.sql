-- reads: merged
SELECT region, region_id FROM dim_regions2
