SELECT row_number() OVER (ORDER BY platform_number, cycle_number, n_levels, parameter) AS row_num,
       platform_number, cycle_number, n_levels AS level_index, parameter, reading, adjusted, text AS qc
FROM (SELECT platform_number, cycle_number, n_levels,
             unnest(['pres', 'temp', 'psal', 'doxy', 'chla']) AS parameter,
             unnest([pres, temp, psal, doxy, chla]) AS reading,
             unnest([pres_adjusted, temp_adjusted, psal_adjusted]) AS adjusted,
             unnest([NULL, temp_qc, psal_qc]) AS flag
      FROM levels)
LEFT JOIN repaired ON flag = stored
WHERE reading IS NOT NULL
