WITH runs AS (
    SELECT job_name, lower(run_id) AS run,
           arg_max(status, run_log_id) FILTER (series_id IS NULL) AS last_status,
           greatest(max(started_utc_dt), max(finished_utc_dt)) AS last_activity_ts,
           count(DISTINCT series_id) FILTER (status = 'SUCCESS') AS series_succeeded,
           count(DISTINCT series_id) FILTER (status = 'FAILED') AS series_failed
    FROM run_log
    GROUP BY ALL
)
SELECT job_name, run AS run_id,
       CASE WHEN last_status <> 'STARTED' THEN last_status
            WHEN last_activity_ts < max(last_activity_ts) OVER () - INTERVAL 24 HOUR THEN 'STALLED'
            ELSE 'RUNNING'
       END AS state,
       last_activity_ts, series_succeeded, series_failed
FROM runs
