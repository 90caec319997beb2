-- The stored observations after `winners`, which the including query supplies, are merged in.
-- Inserted rows have a null id here, since any new id will do.
WITH changed AS (
    SELECT s.obs_id, series_id, observation_date, w.observation_value, w.is_missing,
           w.native_frequency, w.run_id, w.source_raw_id, TIMESTAMP '2026-04-01' AS ingestion_ts_utc,
           if(s.obs_id IS NULL, 'INSERT', 'UPDATE') AS merge_action
    FROM winners w LEFT JOIN silver_observations s USING (series_id, observation_date)
    WHERE coalesce(s.source_raw_id <= w.source_raw_id, true)
      AND (s.observation_value, s.is_missing, s.native_frequency, s.run_id, s.source_raw_id)
          IS DISTINCT FROM
          (w.observation_value, w.is_missing, w.native_frequency, w.run_id, w.source_raw_id)
)
SELECT * FROM changed
UNION ALL BY NAME
SELECT *, 'NONE' AS merge_action FROM silver_observations ANTI JOIN changed USING (obs_id)
