SELECT platform_number, date_trunc('month', time)::DATE AS month_start, (floor(pres / 50) * 50)::INT AS pressure_band,
       count(*) AS level_count, avg(temp) AS mean_temp, avg(psal) AS mean_psal
FROM profiles JOIN levels USING (platform_number, cycle_number)
WHERE time IS NOT NULL AND pres BETWEEN -50 AND 12000
GROUP BY ALL
