WITH described AS (
    SELECT * FROM ${metadata_outcomes}
    QUALIFY response_id = max(response_id) OVER (PARTITION BY series_id) AND reason IS NULL
), fetched AS (
    SELECT series_id, json_extract(TRY_CAST(response_json AS JSON), '$.observations[*]') AS elements
    FROM ${response_outcomes}
    QUALIFY response_id = max(response_id) OVER (PARTITION BY series_id) AND reason IS NULL
), measured AS (
    SELECT series_id,
           [TRY_CAST(e ->> 'date' AS DATE) FOR e IN elements
            IF regexp_full_match(e ->> 'date', '\d{4}-\d\d-\d\d') AND (e ->> 'date') >= '0001'] AS dates,
           len(elements) AS n,
           len([e FOR e IN elements IF (e ->> 'value') = '.']) AS missing
    FROM fetched
), shares AS (
    SELECT *, missing * 1000000 // greatest(n, 1) AS whole, missing * 1000000 % greatest(n, 1) AS rest
    FROM measured
)
SELECT series_id, metric_name, native_frequency, units, seasonal_adjustment,
       list_min(dates) AS start_date, list_max(dates) AS end_date,
       n AS obs_count, missing AS missing_count,
       (whole + (2 * rest + whole % 2 > n)::INT) / 10000 AS missing_pct
FROM described JOIN shares USING (series_id)
