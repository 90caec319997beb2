WITH seen AS (
    SELECT series_id, observation_date, min(fetched_ts_utc) AS first_seen
    FROM ${staged_rows}
    WHERE observation_value IS NOT NULL
    GROUP BY ALL
), releases AS (
    SELECT series_id, (first_seen::DATE - observation_date)::INT AS delay
    FROM seen
    QUALIFY first_seen > min(first_seen) OVER (PARTITION BY series_id)
)
SELECT series_id, count(*) AS release_count, min(delay) AS min_delay_days,
       median(delay::DOUBLE) AS median_delay_days, max(delay) AS max_delay_days
FROM releases
GROUP BY series_id
