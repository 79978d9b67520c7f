-- The views that every statement may use. NaN is recognised by its text, because Parquet statistics
-- leave it out and DuckDB would optimise a numeric test away.
WITH characters AS (
    SELECT array_to_string(
        [chr(code::INT) FOR code IN range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203)
                                    || [8232, 8233, 8239, 8287, 12288]], '') AS spaces
), stored_texts AS (
    SELECT 'float_meta' AS table_name, * FROM (UNPIVOT (SELECT platform_number, platform_type, project_name, pi_name,
        data_centre, date_update, end_mission_status, anomaly, customisation, calibration_equation_type
        FROM float_meta) ON COLUMNS(*))
    UNION ALL SELECT 'core_profiles', * FROM (UNPIVOT (SELECT platform_number, direction, date_update, data_mode,
        data_centre, sampling_scheme_summary, firmware_version FROM core_profiles) ON COLUMNS(*))
    UNION ALL SELECT 'bgc_profiles', * FROM (UNPIVOT (SELECT platform_number, direction, date_update, data_mode
        FROM bgc_profiles) ON COLUMNS(*))
    UNION ALL SELECT 'float_tech', * FROM (UNPIVOT (SELECT platform_number, date_update, technical_parameter_name,
        technical_parameter_value FROM float_tech) ON COLUMNS(*))
    UNION ALL SELECT 'measurements', * FROM (UNPIVOT (SELECT platform_number, temp_qc, psal_qc, cndc_qc
        FROM measurements) ON COLUMNS(*))
), unescaped AS (
    SELECT stored, CASE
        WHEN starts_with(stored, '\x')
            AND regexp_full_match(replace(stored, '\x', ''), '([[:space:]]*[0-9a-fA-F]{2})*[[:space:]]*')
        THEN unhex(regexp_replace(replace(stored, '\x', ''), '[[:space:]]', '', 'g'))
        ELSE encode(stored) END AS raw
    FROM (SELECT DISTINCT value AS stored FROM stored_texts)
), raw_texts AS (
    SELECT unnest([platform_number, platform_type, project_name, pi_name]) AS raw FROM staged_meta
    UNION SELECT unnest([platform_number, direction, vertical_sampling_scheme]) FROM staged_profiles
    UNION SELECT raw FROM unescaped
), cleaned AS (
    -- The pattern keeps the well-formed UTF-8 sequences of a hex dump and drops any other byte.
    SELECT raw, trim(trim(decode(unhex(regexp_replace(hex(raw),
        '([0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)[89AB].'
        || '|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].[89AB].)|..', '\1', 'g'))), (FROM characters)), chr(0)) AS text
    FROM raw_texts
), repaired AS (
    SELECT stored, text FROM unescaped JOIN cleaned USING (raw)
), levels AS (
    SELECT platform_number, cycle_number, n_levels, temp_qc, psal_qc, cndc_qc,
           if(COLUMNS('^((pres|temp|psal)(_adjusted)?|doxy|chla|cndc)$')::TEXT LIKE '%nan', NULL,
              COLUMNS('^((pres|temp|psal)(_adjusted)?|doxy|chla|cndc)$')) AS "\1"
    FROM measurements
), sightings AS (
    SELECT * REPLACE (if(juld::TEXT LIKE '%nan', NULL, juld) AS juld,
                      if(latitude::TEXT LIKE '%nan', NULL, latitude) AS latitude,
                      if(longitude::TEXT LIKE '%nan', NULL, longitude) AS longitude),
           CASE WHEN juld >= 0 AND juld < 99999 THEN TIMESTAMP '1950-01-01' + to_days(try_cast(floor(juld) AS INT))
               + to_microseconds(try_cast(round((juld - floor(juld)) * 86400e6) AS BIGINT)) END AS time,
           CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude + longitude)::TEXT NOT LIKE '%nan'
           THEN [
               cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
               sin(radians(latitude))] END AS xyz,
           1 = row_number() OVER (PARTITION BY table_name, platform_number, cycle_number
                                  ORDER BY date_update DESC NULLS LAST, row_id DESC) AS is_current
    FROM (SELECT 'core_profiles' AS table_name, * FROM core_profiles
          UNION ALL BY NAME SELECT 'bgc_profiles' AS table_name, * FROM bgc_profiles
          UNION ALL BY NAME SELECT 'trajectories' AS table_name, * FROM trajectories)
), versions AS (
    FROM sightings WHERE table_name = 'core_profiles'
), profiles AS (
    FROM versions WHERE is_current
), placed AS (
    FROM profiles WHERE time IS NOT NULL AND xyz IS NOT NULL
), fixes AS (
    FROM sightings WHERE table_name = 'trajectories' AND platform_number IS NOT NULL AND xyz IS NOT NULL
), examples AS (
    SELECT placed.*, n_levels, pres, temp, psal
    FROM placed JOIN levels USING (platform_number, cycle_number)
    WHERE temp IS NOT NULL AND pres IS NOT NULL AND platform_number IN (SELECT platform_number FROM float_meta)
), requests AS (
    SELECT DISTINCT * REPLACE (if(pressure::TEXT LIKE '%nan', NULL, pressure) AS pressure),
           CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude + longitude)::TEXT NOT LIKE '%nan'
           THEN [
               cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
               sin(radians(latitude))] END AS xyz
    FROM user_requests
), descriptions AS (
    SELECT DISTINCT ON (record_id) s.* REPLACE (text AS platform_number)
    FROM staged_meta s LEFT JOIN cleaned ON raw = s.platform_number
), records AS (
    SELECT DISTINCT ON (record_id) s.* REPLACE (text AS platform_number),
           coalesce(text != '' AND cycle_number IS NOT NULL, false) AS has_key
    FROM staged_profiles s LEFT JOIN cleaned ON raw = s.platform_number
), record_levels AS (
    SELECT record_id, platform_number, cycle_number, has_key, n_levels,
           if(COLUMNS('^(pres|temp|psal|doxy|nitrate)$')[n_levels + 1]::TEXT LIKE '%nan', NULL,
              COLUMNS('^(pres|temp|psal|doxy|nitrate)$')[n_levels + 1]) AS "\1",
           COLUMNS('^(pres|temp|psal|doxy|nitrate)$') IS NOT NULL AS "has_\1"
    FROM (SELECT *, unnest(range(greatest(len(pres), len(temp), len(psal), len(doxy), len(nitrate)))) AS n_levels
          FROM records)
), merged_levels AS (
    SELECT platform_number, cycle_number, n_levels,
           last(pres ORDER BY record_id NULLS FIRST) FILTER (has_pres IS NOT false) AS pres,
           last(temp ORDER BY record_id NULLS FIRST) FILTER (has_temp IS NOT false) AS temp,
           last(psal ORDER BY record_id NULLS FIRST) FILTER (has_psal IS NOT false) AS psal,
           last(doxy ORDER BY record_id NULLS FIRST) FILTER (has_doxy IS NOT false) AS doxy,
           max(chla) AS chla,
           last(nitrate ORDER BY record_id NULLS FIRST) FILTER (has_nitrate IS NOT false) AS nitrate
    FROM (FROM levels UNION ALL BY NAME FROM record_levels WHERE has_key)
    GROUP BY ALL
), maintained_cells AS (
    SELECT 'float_meta' AS table_name, * FROM (UNPIVOT
        (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM float_meta) ON COLUMNS(*))
    UNION ALL SELECT 'core_profiles', * FROM (UNPIVOT
        (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM core_profiles) ON COLUMNS(*))
    UNION ALL SELECT 'bgc_profiles', * FROM (UNPIVOT
        (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM bgc_profiles) ON COLUMNS(*))
    UNION ALL SELECT 'float_tech', * FROM (UNPIVOT
        (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM float_tech) ON COLUMNS(*))
    UNION ALL SELECT 'measurements', * FROM (UNPIVOT
        (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM measurements) ON COLUMNS(*))
), keyed_rows AS (
    SELECT 'core_profiles' AS table_name, platform_number, cycle_number, row_id, date_update FROM core_profiles
    UNION ALL SELECT 'bgc_profiles', platform_number, cycle_number, row_id, date_update FROM bgc_profiles
    UNION ALL SELECT 'float_tech', platform_number, cycle_number, row_id, date_update FROM float_tech
), maintenance_findings AS (
    SELECT table_name, name AS column_name, count(*) AS total_rows,
           count(*) FILTER (
               trim(value[2], (FROM characters))
                   NOT IN ('', '0', '0.0', 'n/a', 'N/A', 'none', 'None', 'NONE', 'nan', 'NaN', 'NAN')
               AND (value[1] != 'DOUBLE' OR value[2] NOT IN ('-0.0', '-nan'))) AS meaningful_rows,
           meaningful_rows = 0 AND name NOT IN ('platform_number', 'cycle_number', 'n_levels', 'row_id') AS would_drop,
           (SELECT count(*) - count(DISTINCT (platform_number, cycle_number))
            FROM keyed_rows k WHERE k.table_name = c.table_name) AS surplus_rows
    FROM maintained_cells c GROUP BY table_name, name
), training_join AS (
    SELECT p.row_id,
           (SELECT text FROM repaired WHERE stored = p.platform_number) AS platform_number, p.cycle_number,
           (SELECT text FROM repaired WHERE stored = p.direction) AS direction,
           p.juld, p.latitude, p.longitude,
           (SELECT text FROM repaired WHERE stored = p.date_update) AS date_update,
           (SELECT text FROM repaired WHERE stored = p.data_mode) AS data_mode,
           (SELECT text FROM repaired WHERE stored = p.data_centre) AS data_centre,
           (SELECT text FROM repaired WHERE stored = p.sampling_scheme_summary) AS sampling_scheme_summary,
           (SELECT text FROM repaired WHERE stored = p.firmware_version) AS firmware_version, p.config_mission_number,
           f.last_updated,
           (SELECT text FROM repaired WHERE stored = f.platform_type) AS platform_type,
           (SELECT text FROM repaired WHERE stored = f.project_name) AS project_name,
           (SELECT text FROM repaired WHERE stored = f.pi_name) AS pi_name,
           (SELECT text FROM repaired WHERE stored = f.data_centre) AS data_centre_1,
           (SELECT text FROM repaired WHERE stored = f.date_update) AS date_update_1,
           (SELECT text FROM repaired WHERE stored = f.end_mission_status) AS end_mission_status,
           (SELECT text FROM repaired WHERE stored = f.anomaly) AS anomaly,
           (SELECT text FROM repaired WHERE stored = f.customisation) AS customisation,
           (SELECT text FROM repaired WHERE stored = f.calibration_equation_type) AS calibration_equation_type,
           if(COLUMNS('^(calib_.*)')::TEXT LIKE '%nan', NULL, COLUMNS('^(calib_.*)')) AS "\1",
           n_levels, pres, temp, psal, pres_adjusted, temp_adjusted, psal_adjusted, doxy, chla, cndc,
           (SELECT text FROM repaired WHERE stored = l.temp_qc) AS temp_qc,
           (SELECT text FROM repaired WHERE stored = l.psal_qc) AS psal_qc,
           (SELECT text FROM repaired WHERE stored = l.cndc_qc) AS cndc_qc
    FROM versions p
    LEFT JOIN float_meta f ON p.platform_number = f.platform_number
    LEFT JOIN levels l ON p.platform_number = l.platform_number AND p.cycle_number = l.cycle_number
), training_validity AS (
    SELECT name AS column_name, count(*) AS total_rows,
           count(value.text) FILTER (NOT value.is_text OR lower(trim(value.text, (FROM characters)))
               NOT IN ('', '0', '0.0', 'n/a', 'none', 'nan', 'not specified')) AS valid_rows,
           100 * valid_rows / total_rows AS valid_percent,
           name NOT IN ('platform_number', 'cycle_number', 'n_levels')
               AND if(bool_or(value.is_text), valid_percent < 1, valid_rows = 0) AS dropped
    FROM (UNPIVOT (SELECT {text: COLUMNS(*)::VARCHAR, is_text: typeof(COLUMNS(*)) = 'VARCHAR'} FROM training_join)
          ON COLUMNS(*))
    WHERE name != 'row_id' GROUP BY name
), training_rows AS (
    FROM training_join
    QUALIFY 1 = row_number() OVER (PARTITION BY platform_number, cycle_number, n_levels
                                   ORDER BY juld DESC NULLS LAST, row_id DESC)
)
