WITH readings AS ${daily_readings}
SELECT p.economy_id, p.observation_date, p.reading AS policy_rate, b.reading AS card_balance,
       c.reading AS consumer_credit, u.reading AS unemployment, d.reading AS delinquency,
       (p.observation_date - d.observation_date)::INT AS delinquency_age_days
FROM (FROM readings WHERE measure = 'dff_avg') p
ASOF LEFT JOIN (FROM readings WHERE measure = 'cc_balance_avg') b
    ON b.economy_id = p.economy_id AND b.observation_date <= p.observation_date
ASOF LEFT JOIN (FROM readings WHERE measure = 'consumer_credit_total') c
    ON c.economy_id = p.economy_id AND c.observation_date <= p.observation_date
ASOF LEFT JOIN (FROM readings WHERE measure = 'unemployment_rate') u
    ON u.economy_id = p.economy_id AND u.observation_date <= p.observation_date
ASOF LEFT JOIN (FROM readings WHERE measure = 'cc_delinquency_rate') d
    ON d.economy_id = p.economy_id AND d.observation_date <= p.observation_date
