SELECT date_trunc('minute', voting_time) AS minute_start, candidate_id,
    count(*) AS messages, coalesce(sum(vote), 0)::BIGINT AS votes
FROM vote_events
WHERE candidate_id IS NOT NULL
    AND msg_time < minute_start + INTERVAL 2 MINUTES
    AND minute_start + INTERVAL 2 MINUTES <= (SELECT max(msg_time) FROM vote_messages)
GROUP BY ALL
