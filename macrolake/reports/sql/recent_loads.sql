SELECT silver_load_tracker_id, row_number() OVER (ORDER BY silver_load_tracker_id DESC)::INT AS recency,
       lower(run_id) AS run_id, job_name, status, total_rows_staged, total_rows_inserted,
       total_rows_updated, started_utc_dt, finished_utc_dt
FROM load_tracker
QUALIFY recency <= 50
