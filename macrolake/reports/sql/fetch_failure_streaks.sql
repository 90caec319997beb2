WITH fetches AS (
    SELECT series_id, status, started_utc_dt, min(run_log_id) AS id
    FROM run_log
    WHERE job_name = 'load_bronze_raw' AND series_id IS NOT NULL AND status IN ('SUCCESS', 'FAILED')
    GROUP BY series_id, lower(run_id), status, started_utc_dt
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY started_utc_dt, id) AS place
    FROM fetches
), streaks AS (
    SELECT *, place - max(if(status = 'SUCCESS', place, 0)) OVER (PARTITION BY series_id ORDER BY place)
                  AS streak
    FROM placed
)
SELECT series_id, count(*) AS fetch_count, count(*) FILTER (status = 'FAILED') AS failure_count,
       max(streak) AS longest_streak, arg_max(streak, place) AS current_streak,
       max(started_utc_dt) FILTER (status = 'SUCCESS') AS last_success_ts
FROM streaks
GROUP BY series_id
HAVING failure_count > 0
