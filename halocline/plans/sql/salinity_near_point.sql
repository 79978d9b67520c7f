SELECT platform_number, cycle_number, n_levels, time AS profile_time,
       round(2 * 6371.0088 * asin(least(list_distance(xyz, [1, 0, 0]) / 2, 1)), 3) AS distance_km, pres, psal
FROM placed JOIN levels USING (platform_number, cycle_number)
WHERE year(time) = 2023 AND month(time) = 3 AND distance_km <= 500 AND psal IS NOT NULL
