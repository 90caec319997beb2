WITH classed AS (
    SELECT raw_id, run_id, series_id, length(response_json) AS body_chars,
           CASE WHEN run_id IN (SELECT run_id FROM ${pending_runs}) THEN 'pending'
                WHEN lower(run_id) IN (SELECT lower(run_id) FROM ${bad_payloads}) THEN 'bad_run'
           END AS hold
    FROM bronze_payloads
), newest AS (
    SELECT max(source_raw_id) AS raw_id
    FROM ${staged_rows}
    WHERE source_raw_id IN (SELECT raw_id FROM classed WHERE hold IS NULL)
    GROUP BY series_id, observation_date
), reasoned AS (
    SELECT *,
           CASE WHEN hold IS NOT NULL THEN hold
                WHEN raw_id IN (SELECT source_raw_id FROM silver_observations) THEN 'referenced'
                WHEN raw_id IN (SELECT raw_id FROM newest) THEN 'current'
                ELSE 'superseded'
           END AS reason
    FROM classed
)
SELECT raw_id, run_id, series_id, reason, reason = 'superseded' AS archived, body_chars
FROM reasoned
