WITH records AS (
    SELECT lower(run_id) AS run, silver_load_tracker_id, total_rows_staged
    FROM load_tracker
    WHERE job_name = 'load_silver_from_bronze' AND status = 'SUCCESS'
    QUALIFY silver_load_tracker_id = max(silver_load_tracker_id) OVER (PARTITION BY lower(run_id))
), stored AS (
    SELECT lower(run_id) AS run, count(*) AS n, count(DISTINCT series_id) AS series
    FROM silver_observations
    GROUP BY ALL
)
SELECT run AS run_id, total_rows_staged, coalesce(n, 0) AS silver_rows,
       coalesce(series, 0) AS series_count,
       CASE WHEN silver_load_tracker_id IS NULL THEN 'untracked'
            WHEN total_rows_staged IS NULL THEN 'no_count'
            WHEN total_rows_staged = silver_rows THEN 'match'
            WHEN silver_rows = 0 THEN 'superseded'
            WHEN silver_rows < total_rows_staged THEN 'fewer'
            ELSE 'more'
       END AS verdict
FROM records FULL JOIN stored USING (run)
