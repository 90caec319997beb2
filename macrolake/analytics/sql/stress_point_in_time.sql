WITH cells AS (
    UNPIVOT (SELECT economy_id, month_key, unemployment_rate, cc_delinquency_rate, dff_avg,
                    -t10y2y_avg AS inversion
             FROM gold_monthly)
    ON unemployment_rate, cc_delinquency_rate, dff_avg, inversion INTO NAME component VALUE v
), shifted AS (
    SELECT *, (v::DECIMAL(30, 6) - min(v) OVER (PARTITION BY economy_id, component))::DOUBLE AS x
    FROM cells
), scores AS (
    SELECT economy_id, month_key,
           if(min(x) OVER history < max(x) OVER history,
              (x - avg(x) OVER history) / stddev_samp(x) OVER history, NULL) AS z
    FROM shifted
    WINDOW history AS (PARTITION BY economy_id, component ORDER BY month_key)
)
SELECT economy_id, month_key, count(z)::INT AS component_count,
       avg(z)::DECIMAL(10, 4) AS point_in_time_index,
       any_value(stress_index) - avg(z)::DECIMAL(10, 4) AS hindsight_gap
FROM gold_monthly LEFT JOIN scores USING (economy_id, month_key)
GROUP BY economy_id, month_key
