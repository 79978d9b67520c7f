SELECT request_id, (floor(pres / 200) * 200)::INT AS pressure_band, count(*) AS level_count,
       avg(temp) AS mean_temp, min(temp) AS min_temp, max(temp) AS max_temp
FROM (SELECT DISTINCT request_id, p.platform_number, p.cycle_number
      FROM requests r JOIN placed p ON month(time) = wanted_month
      WHERE round(2 * 6371.0088 * asin(least(list_distance(p.xyz, r.xyz) / 2, 1)), 3) <= 100)
JOIN levels USING (platform_number, cycle_number)
WHERE temp IS NOT NULL AND pres BETWEEN -50 AND 12000
GROUP BY ALL
