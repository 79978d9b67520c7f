WITH holdings AS (
    SELECT DISTINCT table_name, platform_number, cycle_number FROM keyed_rows
    UNION ALL SELECT 'measurements', platform_number, NULL FROM measurements
    UNION ALL SELECT 'trajectories', platform_number, NULL FROM trajectories
    UNION ALL SELECT 'float_meta', platform_number, NULL FROM float_meta
)
SELECT platform_number, bool_or(table_name = 'float_meta') AS has_meta,
       (SELECT text FROM repaired WHERE stored = f.project_name) AS project_name,
       (SELECT text FROM repaired WHERE stored = f.pi_name) AS pi_name,
       count(*) FILTER (table_name = 'core_profiles') AS profile_count,
       count(*) FILTER (table_name = 'bgc_profiles') AS bgc_count,
       count(*) FILTER (table_name = 'float_tech') AS tech_count,
       count(*) FILTER (table_name = 'measurements') AS level_count,
       count(*) FILTER (table_name = 'trajectories') AS trajectory_count,
       (SELECT min(time) FROM profiles p WHERE p.platform_number = h.platform_number) AS first_time,
       (SELECT max(time) FROM profiles p WHERE p.platform_number = h.platform_number) AS last_time
FROM holdings h LEFT JOIN float_meta f USING (platform_number)
WHERE platform_number IS NOT NULL GROUP BY platform_number, f.project_name, f.pi_name
