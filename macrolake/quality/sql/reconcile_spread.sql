SELECT economy_id, month_key, dgs10_avg, dgs2_avg, t10y2y_avg,
       (dgs10_avg::DECIMAL(19, 6) - dgs2_avg)::DECIMAL(19, 6) AS expected_t10y2y,
       coalesce(abs(t10y2y_avg - expected_t10y2y) <= 0.000001, false) AS within_tolerance
FROM gold_monthly
WHERE dgs10_avg IS NOT NULL AND dgs2_avg IS NOT NULL
