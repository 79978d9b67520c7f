WITH keys (table_name, platform_number, cycle_number, n_levels) AS (
    SELECT 'measurements', platform_number, cycle_number, n_levels FROM measurements
    UNION ALL SELECT 'float_meta', platform_number, NULL, NULL FROM float_meta
    UNION ALL SELECT table_name, platform_number, cycle_number, NULL FROM keyed_rows
    UNION ALL SELECT 'staged_meta', nullif(text, ''), NULL, NULL
              FROM staged_meta LEFT JOIN cleaned ON raw = platform_number
    UNION ALL SELECT 'staged_profiles', nullif(text, ''), cycle_number, NULL
              FROM staged_profiles LEFT JOIN cleaned ON raw = platform_number
)
SELECT *,
       if(platform_number IS NULL OR (cycle_number IS NULL AND table_name NOT LIKE '%meta'), 'null_key', 'repeated_key')
           AS violation,
       count(*) AS row_count
FROM keys GROUP BY ALL HAVING violation = 'null_key' OR row_count > 1
