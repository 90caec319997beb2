WITH elements AS (
    SELECT * FROM ${staged_rows}
    QUALIFY element_pos = max(element_pos) OVER (PARTITION BY source_raw_id, observation_date)
)
SELECT o.series_id,
       CASE WHEN o.source_raw_id IS NULL THEN 'no_lineage'
            WHEN b.raw_id IS NULL THEN 'no_payload'
            WHEN b.series_id <> o.series_id OR b.run_id <> o.run_id THEN 'wrong_payload'
            WHEN e.element_pos IS NULL THEN 'not_in_payload'
            WHEN e.observation_value IS DISTINCT FROM o.observation_value
                 OR e.is_missing <> o.is_missing THEN 'differs'
            ELSE 'ok'
       END AS verdict,
       count(*) AS row_count, min(obs_id) AS first_obs_id
FROM silver_observations o
LEFT JOIN bronze_payloads b ON b.raw_id = o.source_raw_id
LEFT JOIN elements e ON e.source_raw_id = o.source_raw_id AND e.observation_date = o.observation_date
GROUP BY ALL
