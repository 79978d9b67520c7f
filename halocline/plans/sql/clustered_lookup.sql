SELECT request_id, platform_number, cycle_number, n_levels, juld, pres, temp, psal
FROM requests JOIN levels USING (platform_number, cycle_number) LEFT JOIN profiles USING (platform_number, cycle_number)
