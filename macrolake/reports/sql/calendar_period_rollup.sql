WITH placed AS (
    SELECT series_id, observation_value, unnest(['week', 'quarter', 'year']) AS grain,
           unnest([week_start_date, make_date(year_num, quarter_num * 3 - 2, 1),
                   make_date(year_num, 1, 1)]) AS period_start
    FROM ${valid_observations} JOIN dim_date ON calendar_date = observation_date
), periods AS (
    SELECT series_id, grain, period_start, count(*) AS n, min(observation_value) AS min_value,
           max(observation_value) AS max_value, (sum(observation_value) * 1000000)::HUGEINT AS s
    FROM placed
    GROUP BY ALL
)
SELECT series_id, grain, period_start, n AS point_count, min_value, max_value,
       ((sign(s) * ((2 * abs(s) + n) // (2 * n)))::DECIMAL(30, 0) * 0.000001)::DECIMAL(18, 6)
           AS mean_value
FROM periods
