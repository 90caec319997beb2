WITH stored AS (
    SELECT *
    FROM silver_observations
    QUALIFY obs_id = max(obs_id) OVER (PARTITION BY series_id, observation_date)
)
SELECT series_id, observation_date,
       CASE WHEN s.obs_id IS NULL THEN 'new'
            WHEN s.observation_value IS NULL AND w.observation_value IS NOT NULL THEN 'filled'
            WHEN s.observation_value IS NOT NULL AND w.observation_value IS NULL THEN 'blanked'
            WHEN s.observation_value <> w.observation_value THEN 'revised'
            ELSE 'reflagged'
       END AS change_kind,
       s.observation_value AS old_value, w.observation_value AS new_value, w.is_missing,
       (w.observation_value::DECIMAL(19, 6) - s.observation_value)::DECIMAL(19, 6) AS value_change,
       w.source_raw_id
FROM ${winning_versions} w LEFT JOIN stored s USING (series_id, observation_date)
WHERE coalesce(s.source_raw_id <= w.source_raw_id, true)
  AND (s.observation_value IS DISTINCT FROM w.observation_value
       OR s.is_missing IS DISTINCT FROM w.is_missing)
