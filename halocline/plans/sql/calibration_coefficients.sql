WITH entries AS (
    SELECT record_id, generate_subscripts(predeployment_calib_coefficient, 1) - 1 AS sensor_index,
           translate(unnest(predeployment_calib_coefficient), (FROM characters), repeat(' ', 40)) AS text
    FROM descriptions
), pairs AS (
    SELECT record_id, sensor_index, generate_subscripts(found, 1) AS place, unnest(found) AS pair
    FROM (SELECT *, regexp_extract_all(text, '[A-Z0-9]+ *= *-?\d+\.?\d*(?:e-?\d+)?') AS found FROM entries)
)
SELECT record_id, sensor_index::INT AS sensor_index, 'calib_' || lower(trim(split_part(pair, '=', 1))) AS column_name,
       max_by(trim(split_part(pair, '=', 2))::DOUBLE, place) AS coefficient
FROM pairs GROUP BY ALL
