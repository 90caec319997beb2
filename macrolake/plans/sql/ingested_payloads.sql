-- The good responses as payloads. Ids are shifted just far enough to lie above the stored ones.
SELECT response_id,
       response_id + greatest(0, (SELECT greatest(0, max(raw_id)) + 1 FROM bronze_payloads)
                                 - min(response_id) OVER ()) AS raw_id,
       run_id, fetched_ts_utc AS ingestion_ts_utc, series_id, source_url, http_status_code,
       api_observation_count, response_json
FROM ${response_outcomes}
WHERE reason IS NULL
