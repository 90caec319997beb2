WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, observation_date
                                 ORDER BY fetched_ts_utc DESC, source_raw_id DESC, element_pos DESC) AS age
    FROM ${staged_rows}
), past AS (
    SELECT * FROM ordered
    WHERE fetched_ts_utc < TIMESTAMP '2026-03-01'
    QUALIFY age = min(age) OVER (PARTITION BY series_id, observation_date)
)
SELECT series_id, observation_date, past.observation_value AS value_then,
       past.source_raw_id AS raw_id_then, present.observation_value AS value_now,
       value_then IS DISTINCT FROM value_now AS was_revised
FROM past JOIN (FROM ordered WHERE age = 1) present USING (series_id, observation_date)
