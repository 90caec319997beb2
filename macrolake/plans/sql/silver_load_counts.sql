-- Each stored row is followed through its key's versions: one that an earlier version reached
-- holds that version, and so differs from the next.
WITH staged AS (SELECT * REPLACE (lower(run_id) AS run_id), run_id AS spelling FROM ${loadable_rows}),
versions AS (
    SELECT *, lag(source_raw_id) OVER (PARTITION BY series_id, observation_date ORDER BY source_raw_id)
                  AS earlier_raw_id
    FROM (SELECT * FROM staged
          QUALIFY row_number() OVER (PARTITION BY run_id, series_id, observation_date
                                     ORDER BY source_raw_id DESC, element_pos DESC) = 1)
), effects AS (
    SELECT v.run_id, series_id, observation_date,
           bool_or(s.obs_id IS NULL AND earlier_raw_id IS NULL) AS inserts,
           bool_or(earlier_raw_id >= coalesce(s.source_raw_id, earlier_raw_id)
                   OR s.obs_id IS NOT NULL AND coalesce(s.source_raw_id <= v.source_raw_id, true)
                   AND (s.observation_value, s.is_missing, s.native_frequency, s.run_id, s.source_raw_id)
                       IS DISTINCT FROM
                       (v.observation_value, v.is_missing, v.native_frequency, v.spelling, v.source_raw_id)
           ) AS updates
    FROM versions v LEFT JOIN silver_observations s USING (series_id, observation_date)
    GROUP BY ALL
), runs AS (
    SELECT DISTINCT lower(run_id) AS run_id,
           lower(run_id) NOT IN (SELECT lower(run_id) FROM ${bad_payloads}) AS is_sound
    FROM ${pending_runs}
)
SELECT run_id, if(is_sound, 'SUCCESS', 'FAILED') AS status,
       if(is_sound, coalesce(n, 0), NULL) AS total_rows_staged,
       if(is_sound, coalesce(inserted, 0), NULL) AS total_rows_inserted,
       if(is_sound, coalesce(updated, 0), NULL) AS total_rows_updated
FROM runs
LEFT JOIN (SELECT run_id, count(*) AS n FROM staged GROUP BY run_id) USING (run_id)
LEFT JOIN (SELECT run_id, count(*) FILTER (inserts) AS inserted, count(*) FILTER (updates) AS updated
           FROM effects GROUP BY run_id) USING (run_id)
