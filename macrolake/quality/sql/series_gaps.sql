WITH steps AS (
    SELECT series_id,
           lag(observation_date) OVER (PARTITION BY series_id ORDER BY observation_date)
               AS last_date_before,
           observation_date AS first_date_after
    FROM ${one_value_per_date}
)
SELECT steps.*, native_frequency, (first_date_after - last_date_before)::INT AS gap_days
FROM steps JOIN series_catalog USING (series_id)
WHERE gap_days > CASE native_frequency WHEN 'D' THEN 4 WHEN 'W' THEN 7
                                       WHEN 'M' THEN 31 WHEN 'Q' THEN 92 END
