SELECT * EXCLUDE (response_json), length(response_json) AS body_chars
FROM ${ingested_payloads}
