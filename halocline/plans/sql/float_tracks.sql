SELECT *, coalesce(sum(leg_km) OVER (PARTITION BY platform_number ORDER BY point_number), 0) AS track_km
FROM (SELECT platform_number, row_number() OVER track AS point_number, time AS point_time, latitude, longitude,
             round(2 * 6371.0088 * asin(round(list_distance(xyz, lag(xyz) OVER track) / 2, 15)), 3) AS leg_km
      FROM (SELECT DISTINCT platform_number, juld, latitude, longitude, time, xyz FROM fixes WHERE time IS NOT NULL)
      WINDOW track AS (PARTITION BY platform_number ORDER BY juld, latitude, longitude))
