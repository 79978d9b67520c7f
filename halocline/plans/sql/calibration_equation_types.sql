SELECT record_id, place::INT AS sensor_index, sensors[place + 1] AS sensor,
       CASE WHEN texts[place + 1] IS NULL THEN 'not specified'
            WHEN contains(texts[place + 1], 'y=thermistor output') AND contains(texts[place + 1], 'pressure (psia)')
                THEN 'Standard Pressure/Temperature Formula'
            ELSE 'Custom or Unknown Formula' END AS calibration_equation_type
FROM (SELECT record_id, sensors, predeployment_calib_equation AS texts,
             unnest(range(greatest(len(predeployment_calib_equation), 1))) AS place
      FROM descriptions)
