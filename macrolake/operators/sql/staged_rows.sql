-- The dated elements of the payloads that are not bad.
SELECT raw_id AS source_raw_id, element_pos, run_id, ingestion_ts_utc AS fetched_ts_utc, series_id,
       observation_date, observation_value, is_missing,
       coalesce(native_frequency, 'U') AS native_frequency
FROM ${payload_elements} LEFT JOIN series_catalog USING (series_id)
WHERE date_text IS NOT NULL
QUALIFY bool_and(observation_date IS NOT NULL) OVER (PARTITION BY raw_id)
