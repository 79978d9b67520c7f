SELECT table_name, max(total_rows) AS rows_before, max(total_rows - surplus_rows) AS rows_after,
       (count(*) FILTER (NOT would_drop))::INT AS columns_after,
       coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (would_drop), '') AS dropped_columns
FROM maintenance_findings GROUP BY table_name
