WITH matches AS (
    SELECT request_id, p.platform_number, p.cycle_number,
           round(2 * 6371.0088 * asin(least(list_distance(p.xyz, r.xyz) / 2, 1)), 3) AS distance_km
    FROM requests r JOIN placed p ON month(time) = wanted_month
    WHERE distance_km <= 100 AND coalesce(year(time) = wanted_year, true)
)
SELECT request_id,
       count(DISTINCT (platform_number, cycle_number)) FILTER (distance_km IS NOT NULL) AS profile_count,
       count(DISTINCT platform_number) AS float_count, min(distance_km) AS nearest_km,
       count(psal) AS salinity_count, avg(psal) AS mean_salinity
FROM (SELECT request_id FROM requests WHERE xyz IS NOT NULL AND wanted_month BETWEEN 1 AND 12)
LEFT JOIN matches USING (request_id) LEFT JOIN levels USING (platform_number, cycle_number)
GROUP BY request_id
