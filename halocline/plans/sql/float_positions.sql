SELECT platform_number, cycle_number, time AS profile_time, latitude, longitude,
       count(*) OVER (PARTITION BY platform_number) AS profile_count,
       (SELECT text FROM repaired WHERE stored = f.platform_type) AS platform_type,
       (SELECT text FROM repaired WHERE stored = f.project_name) AS project_name
FROM placed LEFT JOIN float_meta f USING (platform_number)
QUALIFY 1 = row_number() OVER (PARTITION BY platform_number ORDER BY juld DESC, cycle_number DESC)
