SELECT platform_number, cycle_number, time AS profile_time, latitude, longitude,
       list(pres ORDER BY n_levels) AS pressures, list(psal ORDER BY n_levels) AS salinities
FROM profiles JOIN levels USING (platform_number, cycle_number)
WHERE xyz IS NOT NULL AND latitude BETWEEN -5 AND 5 AND psal IS NOT NULL
GROUP BY ALL
