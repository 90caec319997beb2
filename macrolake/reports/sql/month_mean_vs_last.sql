WITH months AS (
    SELECT series_id, date_trunc('month', observation_date)::DATE AS month_start,
           (sum(observation_value) * 1000000)::HUGEINT AS s, count(*) AS n,
           last(observation_value ORDER BY observation_date, observation_value) AS last_value_in_month,
           min(observation_date) AS first_obs_date, max(observation_date) AS last_obs_date
    FROM ${valid_observations}
    WHERE native_frequency = 'D'
    GROUP BY ALL
)
SELECT series_id, month_start,
       ((sign(s) * ((2 * abs(s) + n) // (2 * n)))::DECIMAL(30, 0) * 0.000001)::DECIMAL(18, 6)
           AS month_avg,
       last_value_in_month, first_obs_date, last_obs_date, n AS obs_days_in_month
FROM months
