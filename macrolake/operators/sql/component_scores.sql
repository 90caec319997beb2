-- The z-score of each present stress component of `monthly`, which the including query supplies.
WITH cells AS (
    UNPIVOT (SELECT economy_id, month_key, unemployment_rate, cc_delinquency_rate, dff_avg, t10y2y_avg
             FROM monthly)
    ON unemployment_rate, cc_delinquency_rate, dff_avg, t10y2y_avg INTO NAME component VALUE v
), shifted AS (
    SELECT *, (v::DECIMAL(30, 6) - min(v) OVER (PARTITION BY economy_id, component))::DOUBLE AS x
    FROM cells
)
SELECT economy_id, month_key, component,
       avg(v) OVER history AS baseline_mean,
       nullif(stddev_samp(x) OVER history, 0) AS baseline_sd,
       (x - avg(x) OVER history) / nullif(stddev_samp(x) OVER history, 0) AS z,
       if(component = 't10y2y_avg', -1, 1) AS direction
FROM shifted
WINDOW history AS (PARTITION BY economy_id, component)
