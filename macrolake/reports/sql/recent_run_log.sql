SELECT run_log_id, job_name,
       row_number() OVER (PARTITION BY job_name ORDER BY run_log_id DESC)::INT AS recency,
       lower(run_id) AS run_id, series_id, status, row_count, http_status_code, started_utc_dt,
       finished_utc_dt, message
FROM run_log
QUALIFY recency <= 50
