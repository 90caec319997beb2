WITH runs AS (
    SELECT run_id, count(*) AS payload_count, count(DISTINCT series_id) AS series_count,
           min(raw_id) AS first_raw_id, max(raw_id) AS last_raw_id
    FROM bronze_payloads
    GROUP BY run_id
)
SELECT runs.*, count(t.status) AS attempts, arg_max(t.status, silver_load_tracker_id) AS last_status
FROM runs
LEFT JOIN (SELECT * FROM load_tracker WHERE job_name = 'load_silver_from_bronze') t
    ON lower(t.run_id) = lower(runs.run_id)
GROUP BY ALL
HAVING count(*) FILTER (t.status = 'SUCCESS') = 0
