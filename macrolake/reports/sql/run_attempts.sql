WITH events AS (
    SELECT * REPLACE (lower(l.run_id) AS run_id)
    FROM run_log l
    WHERE series_id IS NULL
    QUALIFY run_log_id = min(run_log_id) OVER (
        PARTITION BY job_name, lower(l.run_id), status, started_utc_dt, finished_utc_dt)
), starts AS (
    SELECT *, lead(run_log_id) OVER (PARTITION BY job_name, run_id ORDER BY run_log_id) AS next_id
    FROM events
    QUALIFY status = 'STARTED'
)
SELECT s.job_name, s.run_id,
       row_number() OVER (PARTITION BY s.job_name, s.run_id ORDER BY s.run_log_id)::INT AS attempt_no,
       coalesce(c.status, 'OPEN') AS outcome, s.started_utc_dt, c.finished_utc_dt,
       date_diff('second', s.started_utc_dt, c.finished_utc_dt) AS duration_seconds, c.row_count
FROM starts s LEFT JOIN (FROM events WHERE status <> 'STARTED') c ON c.run_log_id = s.next_id
