WITH readings AS ${daily_readings}, quoted AS (
    SELECT economy_id, observation_date,
           (a.reading::DECIMAL(19, 6) - b.reading)::DECIMAL(19, 6) AS spread
    FROM readings a JOIN readings b USING (economy_id, observation_date)
    WHERE a.measure = 'dgs10_avg' AND b.measure = 'dgs2_avg'
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY economy_id ORDER BY observation_date)
              - row_number() OVER (PARTITION BY economy_id, spread < 0 ORDER BY observation_date) AS spell
    FROM quoted
)
SELECT economy_id, min(observation_date) AS start_date, max(observation_date) AS end_date,
       count(*) AS quoted_days, min(spread) AS deepest_spread,
       first(observation_date ORDER BY spread, observation_date) AS deepest_date
FROM numbered
WHERE spread < 0
GROUP BY economy_id, spell
