SELECT run_id, count(*) - count(reason) AS stored_payloads, count(reason) AS failed_responses,
       coalesce(sum(api_observation_count), 0)::BIGINT AS observation_total,
       if(count(reason) = 0, 'SUCCESS', 'FAILED') AS status
FROM ${response_outcomes}
GROUP BY run_id
