SELECT table_name, name AS column_name, value AS stored_text, text AS repaired_text, count(*) AS row_count
FROM stored_texts JOIN repaired ON value = stored
WHERE text != stored GROUP BY ALL
