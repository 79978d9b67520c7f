SELECT row_number() OVER (ORDER BY platform_number, cycle_number, row_id) AS row_num,
       row_id, platform_number, cycle_number, direction, juld, latitude, longitude, date_update
FROM versions
