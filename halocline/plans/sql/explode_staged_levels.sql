SELECT record_id, platform_number, cycle_number, n_levels, pres, temp, psal, doxy, nitrate FROM record_levels
