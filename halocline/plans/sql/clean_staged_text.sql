SELECT DISTINCT record_id,
       (SELECT text FROM cleaned WHERE raw = s.platform_number) AS platform_number,
       (SELECT text FROM cleaned WHERE raw = s.platform_type) AS platform_type,
       (SELECT text FROM cleaned WHERE raw = s.project_name) AS project_name,
       (SELECT text FROM cleaned WHERE raw = s.pi_name) AS pi_name,
       list_bool_or([bytes IS NOT NULL AND try(decode(bytes)) IS NULL
                     FOR bytes IN [s.platform_number, s.platform_type, s.project_name, s.pi_name]]) AS had_bad_bytes
FROM staged_meta s
