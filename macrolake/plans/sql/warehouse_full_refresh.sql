-- Each stage sees the previous stage's result under the name of the table that it replaces.
WITH ingested AS MATERIALIZED (
    SELECT * FROM bronze_payloads
    UNION ALL BY NAME
    SELECT * EXCLUDE (response_id) FROM ${ingested_payloads}
), loaded AS MATERIALIZED (
    WITH bronze_payloads AS (SELECT * FROM ingested)
    SELECT * FROM ${silver_load}
), extended AS MATERIALIZED (
    WITH silver_observations AS (SELECT * FROM loaded)
    SELECT * FROM dim_date UNION SELECT * FROM ${calendar_seed} UNION SELECT * FROM ${calendar_refresh}
), built AS MATERIALIZED (
    WITH silver_observations AS (SELECT * FROM loaded)
    SELECT * EXCLUDE (merge_action) FROM ${gold_build}
)
SELECT *
FROM (WITH gold_monthly AS (SELECT * FROM built), dim_date AS (SELECT * FROM extended)
      SELECT * FROM ${bi_extract_export})
