SELECT file_id, replace(folder, '_files', '') AS kind, filename, octet_length(content) AS size,
       sha256(content) AS sha256, 'restored' AS outcome, NULL::VARCHAR AS error
FROM inbox_files
WHERE folder IN ('meta_files', 'prof_files', 'tech_files', 'sprof_files', 'rtraj_files') AND suffix(filename, '.nc')
