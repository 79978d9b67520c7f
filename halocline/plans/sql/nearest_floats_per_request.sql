WITH last_seen AS (
    FROM placed QUALIFY 1 = row_number() OVER (PARTITION BY platform_number ORDER BY juld DESC, cycle_number DESC)
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY distance_km, n.platform_number))::INT AS place,
       n.*
FROM requests r,
     LATERAL (SELECT f.platform_number,
                     round(2 * 6371.0088 * asin(least(list_distance(f.xyz, r.xyz) / 2, 1)), 3) AS distance_km
              FROM last_seen f ORDER BY distance_km, f.platform_number LIMIT 5) n
WHERE r.xyz IS NOT NULL
