SELECT series_id, observation_date, observation_value, is_missing, native_frequency, run_id,
       source_raw_id,
       count(DISTINCT source_raw_id) OVER (PARTITION BY series_id, observation_date) AS payload_count
FROM ${staged_rows}
WHERE lower(run_id) NOT IN (SELECT lower(run_id) FROM ${bad_payloads})
QUALIFY row_number() OVER (
    PARTITION BY series_id, observation_date ORDER BY source_raw_id DESC, element_pos DESC) = 1
