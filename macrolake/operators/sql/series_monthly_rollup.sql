WITH months AS (
    SELECT series_id, native_frequency,
           last_day(if(native_frequency = 'Q',
                       date_trunc('quarter', observation_date) + INTERVAL 2 MONTH,
                       observation_date)) AS month_end,
           (sum(observation_value) * 1000000)::HUGEINT AS s, count(*) AS n,
           max(observation_value) AS largest
    FROM ${valid_observations}
    GROUP BY ALL
)
SELECT series_id, native_frequency, strftime(month_end, '%Y%m%d')::BIGINT AS month_key,
       if(native_frequency IN ('M', 'Q'), largest,
          (sign(s) * ((2 * abs(s) + n) // (2 * n)))::DECIMAL(30, 0) * 0.000001)::DECIMAL(18, 6)
           AS monthly_value,
       n AS point_count
FROM months
