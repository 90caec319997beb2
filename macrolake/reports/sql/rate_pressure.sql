SELECT m.economy_id, m.month_key, m.dff_avg, m.sofr_avg, m.t10y2y_avg,
       (m.sofr_avg::DECIMAL(19, 6) - m.dff_avg)::DECIMAL(19, 6) AS funding_gap,
       (m.dff_avg::DECIMAL(19, 6) - p.dff_avg)::DECIMAL(19, 6) AS policy_change_12m,
       m.t10y2y_avg < 0 AS is_inverted
FROM gold_monthly m
LEFT JOIN gold_monthly p ON p.economy_id = m.economy_id AND p.month_key // 100 = m.month_key // 100 - 100
WHERE coalesce(m.dff_avg, m.sofr_avg, m.t10y2y_avg) IS NOT NULL
