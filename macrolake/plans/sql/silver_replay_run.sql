WITH winners AS (
    SELECT *
    FROM ${staged_rows}
    WHERE lower(run_id) = 'bac0f111-7e3d-4a11-8c0d-e0000000a001'
      AND run_id NOT IN (SELECT run_id FROM ${bad_payloads})
    QUALIFY row_number() OVER (
        PARTITION BY series_id, observation_date ORDER BY source_raw_id DESC, element_pos DESC) = 1
)
SELECT series_id, observation_date, w.observation_value, w.is_missing, w.native_frequency, w.run_id,
       w.source_raw_id, s.obs_id AS stored_obs_id, s.observation_value AS old_value,
       if(s.obs_id IS NULL, 'INSERT', 'UPDATE') AS merge_action
FROM winners w LEFT JOIN silver_observations s USING (series_id, observation_date)
WHERE (s.observation_value, s.is_missing, s.native_frequency, s.run_id, s.source_raw_id)
      IS DISTINCT FROM
      (w.observation_value, w.is_missing, w.native_frequency, w.run_id, w.source_raw_id)
