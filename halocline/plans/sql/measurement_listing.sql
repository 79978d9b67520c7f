SELECT row_number() OVER (ORDER BY platform_number, cycle_number, n_levels) AS row_num,
       platform_number, cycle_number, n_levels, pres, temp, psal, temp_qc
FROM levels QUALIFY row_num <= 50
