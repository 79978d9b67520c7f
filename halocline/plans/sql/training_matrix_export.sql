SELECT platform_number, cycle_number, n_levels, juld, latitude, longitude,
       if('date_update' IN kept, date_update, NULL) AS date_update,
       if('date_update_1' IN kept, date_update_1, NULL) AS date_update_1,
       if('pi_name' IN kept, pi_name, NULL) AS pi_name,
       calib_ta0, pres, temp, psal,
       if('temp_qc' IN kept, temp_qc, NULL) AS temp_qc,
       concat_ws('|',
           if('direction' IN kept, 'direction_' || coalesce(direction, 'nan'), NULL),
           if('data_mode' IN kept, 'data_mode_' || coalesce(data_mode, 'nan'), NULL),
           if('platform_type' IN kept, 'platform_type_' || coalesce(platform_type, 'nan'), NULL),
           if('calibration_equation_type' IN kept,
              'calibration_equation_type_' || coalesce(calibration_equation_type, 'nan'), NULL),
           if('sampling_scheme_summary' IN kept,
              'sampling_scheme_summary_' || coalesce(sampling_scheme_summary, 'nan'), NULL)) AS indicators
FROM (SELECT *, (SELECT list(column_name) FROM training_validity WHERE NOT dropped) AS kept FROM training_rows)
