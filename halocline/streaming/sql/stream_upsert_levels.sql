SELECT platform_number, cycle_number, record_count, count(n_levels) AS level_count, max(pres) AS max_pres,
       avg(temp) AS mean_temp, avg(psal) AS mean_psal, avg(nitrate) AS mean_nitrate
FROM (SELECT platform_number, cycle_number, count(*) AS record_count FROM records WHERE has_key GROUP BY ALL)
LEFT JOIN merged_levels USING (platform_number, cycle_number)
GROUP BY ALL
