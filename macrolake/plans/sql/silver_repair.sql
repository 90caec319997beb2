WITH elements AS (
    SELECT * FROM ${staged_rows}
    QUALIFY element_pos = max(element_pos) OVER (PARTITION BY source_raw_id, observation_date)
), judged AS (
    SELECT o.*, e.observation_value AS raw_value, e.is_missing AS raw_missing,
           CASE WHEN o.observation_date IS NULL THEN 'undated'
                WHEN obs_id < max(obs_id) OVER (PARTITION BY o.series_id, o.observation_date)
                    THEN 'duplicate'
                WHEN e.element_pos IS NOT NULL
                     AND (e.observation_value IS DISTINCT FROM o.observation_value
                          OR e.is_missing <> o.is_missing) THEN 'restored'
                ELSE 'kept'
           END AS repair_action
    FROM silver_observations o
    LEFT JOIN elements e USING (source_raw_id, observation_date, series_id, run_id)
)
SELECT obs_id, series_id, observation_date, repair_action,
       observation_value AS old_value,
       if(repair_action = 'restored', raw_value, observation_value) AS observation_value,
       if(repair_action = 'restored', raw_missing, is_missing) AS is_missing,
       repair_action IN ('restored', 'kept')
           AND series_id NOT IN (SELECT series_id FROM silver_series) AS series_added
FROM judged
