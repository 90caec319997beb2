SELECT source_raw_id, element_pos, run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY source_raw_id, observation_date, element_pos)
           AS row_num,
       series_id, observation_date, observation_value, is_missing, native_frequency
FROM ${staged_rows}
