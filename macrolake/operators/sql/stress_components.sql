WITH monthly AS (SELECT * FROM gold_monthly)
SELECT economy_id, month_key, component, baseline_mean, baseline_sd, z::DECIMAL(10, 4) AS z_score,
       (z * direction / count(z) OVER (PARTITION BY economy_id, month_key))::DECIMAL(10, 4)
           AS contribution
FROM ${component_scores}
