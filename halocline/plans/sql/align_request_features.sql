WITH seen AS (
    SELECT coalesce(list(DISTINCT text ORDER BY text), []) FROM examples JOIN repaired ON direction = stored
), aligned AS (
    SELECT request_id,
           ['latitude', 'longitude', 'pressure', 'month', 'day_of_year']
               || ['direction_' || one FOR one IN directions] || ['direction_nan'] AS names,
           [latitude, longitude, pressure, wanted_month, dayofyear(make_date(2001, wanted_month, 15))]
               || [if(direction = one, 1, 0) FOR one IN directions] || [if(direction IS NULL, 1, 0)] AS features
    FROM (SELECT *, (FROM seen) AS directions FROM requests)
    WHERE xyz IS NOT NULL AND pressure IS NOT NULL AND wanted_month BETWEEN 1 AND 12
)
SELECT request_id, generate_subscripts(names, 1)::INT AS ordinal, unnest(names) AS column_name,
       unnest(features) AS feature_value
FROM aligned
