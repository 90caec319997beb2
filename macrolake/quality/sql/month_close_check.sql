WITH points AS (
    SELECT series_id, count(*) AS all_points
    FROM silver_observations
    WHERE last_day(observation_date) = DATE '2025-10-31'
    GROUP BY ALL
), means AS (
    SELECT series_id, (sum(observation_value) * 1000000)::HUGEINT AS s, count(*) AS n,
           last(observation_value ORDER BY observation_date, observation_value) AS last_value_in_month
    FROM ${valid_observations}
    WHERE last_day(observation_date) = DATE '2025-10-31'
    GROUP BY ALL
), latest AS (
    SELECT series_id, max(observation_date) AS latest_observation_date
    FROM ${valid_observations}
    GROUP BY ALL
)
SELECT series_id, economy_id, measure,
       coalesce(all_points, 0) AS all_points, coalesce(n, 0) AS valid_points,
       ((sign(s) * ((2 * abs(s) + n) // (2 * n)))::DECIMAL(30, 0) * 0.000001)::DECIMAL(18, 6)
           AS month_avg,
       last_value_in_month, latest_observation_date,
       CASE WHEN n > 0 THEN 'present'
            WHEN latest_observation_date IS NULL THEN 'no_data'
            WHEN latest_observation_date < DATE '2025-10-01' THEN 'awaited'
            ELSE 'absent'
       END AS availability,
       gold_value, verdict
FROM series_catalog
LEFT JOIN points USING (series_id)
LEFT JOIN means USING (series_id)
LEFT JOIN latest USING (series_id)
LEFT JOIN (SELECT * FROM ${reconcile_measures} WHERE month_key = 20251031) USING (economy_id, measure)
