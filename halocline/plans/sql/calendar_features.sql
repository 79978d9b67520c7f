SELECT row_id, platform_number, cycle_number, time AS profile_time,
       month(time)::INT AS month_number, dayofyear(time)::INT AS day_of_year
FROM versions
