SELECT job_name, lower(l.run_id) AS run_id, status AS final_status, message AS final_message,
       started_utc_dt AS last_log_ts_utc
FROM run_log l
QUALIFY run_log_id = max(run_log_id) OVER (PARTITION BY job_name, lower(l.run_id))
