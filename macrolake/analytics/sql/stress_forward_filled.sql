WITH months AS ${numbered_months}, monthly AS (
    SELECT m.* REPLACE (coalesce(m.cc_delinquency_rate, a.cc_delinquency_rate, b.cc_delinquency_rate)
                        AS cc_delinquency_rate),
           m.cc_delinquency_rate AS own_rate
    FROM months m
    LEFT JOIN months a ON a.economy_id = m.economy_id AND a.month_no = m.month_no - 1
    LEFT JOIN months b ON b.economy_id = m.economy_id AND b.month_no = m.month_no - 2
)
SELECT economy_id, month_key, cc_delinquency_rate AS filled_delinquency,
       own_rate IS NULL AND cc_delinquency_rate IS NOT NULL AS is_carried,
       avg(z * direction)::DECIMAL(10, 4) AS filled_index
FROM monthly LEFT JOIN ${component_scores} USING (economy_id, month_key)
GROUP BY ALL
