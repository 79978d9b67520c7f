WITH latest AS (
    SELECT *, min(received_at) OVER (PARTITION BY platform_number) AS first_received
    FROM descriptions WHERE platform_number != ''
    QUALIFY record_id = max(record_id) OVER (PARTITION BY platform_number)
)
SELECT platform_number, platform_type, project_name, pi_name, date_update, NULL::BIGINT AS last_record_id,
       timezone('UTC', last_updated) AS last_updated
FROM float_meta ANTI JOIN latest USING (platform_number)
UNION ALL
SELECT s.platform_number,
       (SELECT text FROM cleaned WHERE raw = s.platform_type),
       (SELECT text FROM cleaned WHERE raw = s.project_name),
       (SELECT text FROM cleaned WHERE raw = s.pi_name),
       s.date_update, record_id, timezone('UTC', if(f.platform_number IS NULL, first_received, last_updated))
FROM latest s LEFT JOIN float_meta f ON s.platform_number = f.platform_number
