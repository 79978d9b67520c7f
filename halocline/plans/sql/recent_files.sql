SELECT row_number() OVER (ORDER BY processed_at DESC NULLS FIRST, filename) AS row_num,
       filename, timezone('UTC', processed_at) AS processed_at
FROM processed_files QUALIFY row_num <= 50
