WITH slices (slice_name, measure, first_day, final_day) AS (
    VALUES ('weekly_month', 'cc_balance_avg', DATE '2025-04-01', DATE '2025-04-30'),
           ('quarterly_month', 'cc_delinquency_rate', DATE '2024-10-01', DATE '2024-10-31'),
           ('half_open', 'unemployment_rate', DATE '2025-02-01', DATE '2025-02-28'),
           ('half_open', 'consumer_credit_total', DATE '2025-02-01', DATE '2025-02-28'),
           ('open_ended', 'unemployment_rate', DATE '2025-01-01', DATE 'infinity'),
           ('open_ended', 'consumer_credit_total', DATE '2025-01-01', DATE 'infinity')
)
SELECT slice_name, obs_id, series_id, observation_date, observation_value,
       row_number() OVER (PARTITION BY slice_name, series_id
                          ORDER BY observation_date DESC, obs_id DESC)::INT AS recency
FROM ${valid_observations} JOIN series_catalog USING (series_id) JOIN slices USING (measure)
WHERE observation_date BETWEEN first_day AND final_day
