SELECT record_id, platform_number, cycle_number,
       CASE WHEN NOT has_key THEN 'rejected'
            WHEN platform_number IN (SELECT platform_number FROM float_meta) THEN 'accepted'
            WHEN described_at IS NOT NULL THEN 'released'
            ELSE 'waiting' END AS status,
       timezone('UTC', CASE WHEN NOT has_key THEN NULL
            WHEN platform_number IN (SELECT platform_number FROM float_meta) THEN received_at
            WHEN described_at IS NOT NULL THEN greatest(received_at, described_at) END) AS ready_at
FROM records
LEFT JOIN (SELECT platform_number, min(received_at) AS described_at FROM descriptions GROUP BY ALL)
USING (platform_number)
