SELECT m.economy_id, m.month_key, m.consumer_credit_total::DOUBLE / 1000000 AS credit_trillions,
       100 * (m.consumer_credit_total::DECIMAL(19, 2) - p.consumer_credit_total)::DOUBLE
           / nullif(p.consumer_credit_total::DOUBLE, 0) AS credit_yoy_pct,
       100 * (m.cc_balance_avg::DECIMAL(19, 2) - p.cc_balance_avg)::DOUBLE
           / nullif(p.cc_balance_avg::DOUBLE, 0) AS card_yoy_pct,
       m.unemployment_rate, m.cc_delinquency_rate
FROM gold_monthly m
LEFT JOIN gold_monthly p ON p.economy_id = m.economy_id AND p.month_key // 100 = m.month_key // 100 - 100
WHERE m.consumer_credit_total IS NOT NULL OR m.cc_balance_avg IS NOT NULL
   OR m.unemployment_rate IS NOT NULL OR m.cc_delinquency_rate IS NOT NULL
