SELECT record_id,
       if(contains(text, 'Primary sampling:'),
          trim(regexp_replace(replace(text, 'Primary sampling:', ''), '[' || (FROM characters) || ']+', ' ', 'g'), ' '),
          'not specified') AS sampling_scheme_summary
FROM records LEFT JOIN cleaned ON raw = vertical_sampling_scheme
