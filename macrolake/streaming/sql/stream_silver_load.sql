SELECT series_id, observation_date, observation_value, is_missing, native_frequency, run_id,
       source_raw_id
FROM ${staged_rows}
QUALIFY row_number() OVER (
    PARTITION BY series_id, observation_date ORDER BY source_raw_id DESC, element_pos DESC) = 1
