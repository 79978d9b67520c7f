SELECT platform_number, min(time) OVER own AS first_time, time AS last_time, latitude, longitude,
       count(*) OVER own AS fix_count
FROM fixes WHERE time IS NOT NULL
WINDOW own AS (PARTITION BY platform_number)
QUALIFY 1 = row_number() OVER (PARTITION BY platform_number ORDER BY juld DESC, latitude DESC, longitude DESC)
