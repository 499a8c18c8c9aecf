, span AS (SELECT min(date_id) AS first_day, max(date_id) AS last_day FROM fact),
openings AS (
    SELECT s.* FROM dim_stores s, span
    WHERE city IS NOT NULL AND opening_date - 90 >= first_day AND opening_date + 89 <= last_day
),
compared AS (
    SELECT o.store_id AS opening, s.store_id, s.city = o.city AS near,
           sum(revenue) FILTER (date_id < o.opening_date) AS r0, count(*) FILTER (date_id < o.opening_date) AS n0,
           sum(revenue) FILTER (date_id >= o.opening_date) AS r1, count(*) FILTER (date_id >= o.opening_date) AS n1
    FROM openings o
    JOIN dim_stores s ON s.region_id = o.region_id AND s.store_id <> o.store_id AND s.city IS NOT NULL
                     AND (s.opening_date IS NULL OR s.opening_date < o.opening_date - 90)
    JOIN fact f ON f.store_id = s.store_id AND f.date_id BETWEEN o.opening_date - 90 AND o.opening_date + 89
    GROUP BY 1, 2, 3 HAVING n0 > 0 AND n1 > 0
),
changes AS (
    SELECT opening, count(*) FILTER (near) AS neighbours, count(*) FILTER (NOT near) AS others,
           (sum(r1) FILTER (near))::DOUBLE / sum(n1) FILTER (near) / nullif((sum(r0) FILTER (near))::DOUBLE / sum(n0) FILTER (near), 0) - 1 AS c1,
           (sum(r1) FILTER (NOT near))::DOUBLE / sum(n1) FILTER (NOT near)
               / nullif((sum(r0) FILTER (NOT near))::DOUBLE / sum(n0) FILTER (NOT near), 0) - 1 AS c2
    FROM compared GROUP BY 1
)
SELECT o.store_id, region, city, opening_date, coalesce(neighbours, 0) AS neighbours, coalesce(others, 0) AS others,
       c1 AS neighbour_change, c2 AS other_change, c1 - c2 AS impact
FROM openings o JOIN dim_regions USING (region_id) LEFT JOIN changes ON opening = o.store_id
