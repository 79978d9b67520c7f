SELECT table_name, platform_number, count(*) AS rows_before,
       count(*) FILTER (end_mission_status IS DISTINCT FROM 'R') AS rows_after
FROM (SELECT table_name, platform_number FROM keyed_rows WHERE table_name != 'bgc_profiles'
      UNION ALL SELECT 'float_meta', platform_number FROM float_meta)
LEFT JOIN float_meta USING (platform_number)
GROUP BY ALL
