SELECT platform_number, platform_type, timezone('UTC', last_updated) AS last_updated, false AS is_new FROM float_meta
UNION ALL
SELECT platform_number, NULL, TIMESTAMP '2025-02-01', true
FROM (SELECT platform_number FROM descriptions UNION SELECT platform_number FROM records)
ANTI JOIN float_meta USING (platform_number)
WHERE platform_number != ''
