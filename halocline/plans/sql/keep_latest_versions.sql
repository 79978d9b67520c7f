SELECT *, count(*) OVER (PARTITION BY table_name, platform_number, cycle_number) AS versions
FROM keyed_rows
QUALIFY 1 = row_number() OVER (PARTITION BY table_name, platform_number, cycle_number
                               ORDER BY date_update DESC NULLS LAST, row_id DESC)
