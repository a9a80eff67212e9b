SELECT date_trunc('minute', voting_time) AS minute_start, candidate_id,
    count(*) AS messages, coalesce(sum(vote), 0)::BIGINT AS votes
FROM vote_events
WHERE voting_time IS NOT NULL AND candidate_id IS NOT NULL
GROUP BY ALL
