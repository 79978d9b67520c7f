SELECT table_name, row_id, platform_number, cycle_number
FROM keyed_rows ANTI JOIN float_meta USING (platform_number)
WHERE table_name != 'bgc_profiles'
