WITH monthly AS ${monthly_measures}
SELECT economy_id, month_key, count(z)::INT AS component_count,
       avg(z * direction)::DECIMAL(10, 4) AS stress_index
FROM monthly LEFT JOIN ${component_scores} USING (economy_id, month_key)
GROUP BY ALL
