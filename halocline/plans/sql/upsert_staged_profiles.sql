WITH latest AS (
    SELECT platform_number, cycle_number, text AS direction, if(juld::TEXT LIKE '%nan', NULL, juld) AS juld,
           if(latitude::TEXT LIKE '%nan', NULL, latitude) AS latitude,
           if(longitude::TEXT LIKE '%nan', NULL, longitude) AS longitude, date_update
    FROM records LEFT JOIN cleaned ON raw = direction WHERE has_key
    QUALIFY record_id = max(record_id) OVER (PARTITION BY platform_number, cycle_number)
)
SELECT platform_number, cycle_number, 'kept' AS action, direction, juld, latitude, longitude, date_update, data_mode
FROM profiles ANTI JOIN latest USING (platform_number, cycle_number)
UNION ALL BY NAME
SELECT latest.*, if(row_id IS NULL, 'inserted', 'updated') AS action, data_mode
FROM latest LEFT JOIN profiles USING (platform_number, cycle_number)
