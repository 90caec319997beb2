WITH span AS (SELECT DATE '2026-04-01' - 365 AS first_day, DATE '2026-04-01' + 730 AS final_day)
SELECT * FROM ${absent_calendar_rows}
