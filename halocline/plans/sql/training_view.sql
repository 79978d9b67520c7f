SELECT platform_number, cycle_number, latitude, longitude, direction, juld, platform_type, project_name, pi_name,
       temp AS target_temperature, pres AS pressure, psal AS salinity
FROM profiles JOIN float_meta USING (platform_number) JOIN levels USING (platform_number, cycle_number)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND temp IS NOT NULL AND pres IS NOT NULL
