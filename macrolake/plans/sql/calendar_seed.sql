WITH span AS (
    SELECT last_day(min(observation_date)) - 365 AS first_day,
           last_day(max(observation_date)) + 365 AS final_day
    FROM silver_observations
)
SELECT * FROM ${absent_calendar_rows}
