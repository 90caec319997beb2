WITH loaded AS MATERIALIZED ${silver_load},
old_months AS MATERIALIZED ${monthly_measures},
new_months AS MATERIALIZED (
    WITH silver_observations AS (SELECT * FROM loaded) SELECT * FROM ${monthly_measures}
), old_scores AS (
    WITH monthly AS (SELECT * FROM old_months) SELECT * FROM ${component_scores}
), new_scores AS (
    WITH monthly AS (SELECT * FROM new_months) SELECT * FROM ${component_scores}
), old_indices AS (
    SELECT economy_id, month_key, avg(z * direction)::DECIMAL(10, 4) AS old_index
    FROM old_scores GROUP BY ALL
), new_indices AS (
    SELECT economy_id, month_key, avg(z * direction)::DECIMAL(10, 4) AS new_index
    FROM new_scores GROUP BY ALL
), new_cells AS (
    UNPIVOT new_months
    ON unemployment_rate, cc_delinquency_rate, dff_avg, t10y2y_avg INTO NAME component VALUE v
), held_indices AS (
    SELECT economy_id, month_key,
           avg((v - baseline_mean) / baseline_sd * direction)::DECIMAL(22, 4) AS held_index
    FROM new_cells
    JOIN (SELECT DISTINCT ON (economy_id, component) * EXCLUDE (month_key) FROM old_scores)
        USING (economy_id, component)
    GROUP BY ALL
)
SELECT economy_id, month_key, old_index, held_index, new_index,
       held_index - old_index AS data_effect,
       new_index - held_index AS baseline_effect,
       (o.unemployment_rate, o.cc_delinquency_rate, o.dff_avg, o.t10y2y_avg) IS DISTINCT FROM
           (n.unemployment_rate, n.cc_delinquency_rate, n.dff_avg, n.t10y2y_avg) AS inputs_changed,
       coalesce(sign(old_index) * sign(new_index) = -1, false) AS crossed_normal
FROM old_months o FULL JOIN new_months n USING (economy_id, month_key)
LEFT JOIN old_indices USING (economy_id, month_key)
LEFT JOIN held_indices USING (economy_id, month_key)
LEFT JOIN new_indices USING (economy_id, month_key)
