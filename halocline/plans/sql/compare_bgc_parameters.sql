SELECT date_trunc('month', time)::DATE AS month_start, (floor(latitude / 10) * 10)::INT AS latitude_band,
       name AS parameter, count(DISTINCT row_id) AS profile_count, count(*) AS value_count,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM sightings JOIN (UNPIVOT levels ON doxy, chla) USING (platform_number, cycle_number)
WHERE table_name = 'bgc_profiles' AND is_current AND time IS NOT NULL AND xyz IS NOT NULL
GROUP BY ALL
