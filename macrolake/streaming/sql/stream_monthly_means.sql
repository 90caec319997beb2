WITH months AS (
    SELECT series_id, strftime(last_day(observation_date), '%Y%m%d')::BIGINT AS month_key,
           count(*) AS date_count, count(observation_value) AS n,
           (sum(observation_value) * 1000000)::HUGEINT AS s
    FROM ${stream_silver_load}
    GROUP BY ALL
)
SELECT series_id, month_key, date_count, n AS valid_count,
       ((sign(s) * ((2 * abs(s) + n) // nullif(2 * n, 0)))::DECIMAL(30, 0) * 0.000001)::DECIMAL(18, 6)
           AS month_avg
FROM months
