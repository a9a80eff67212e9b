SELECT voting_time::DATE AS vote_date, candidate_id, count(*) AS messages,
    coalesce(sum(vote), 0)::BIGINT AS votes, max(msg_time::DATE) AS last_load_date
FROM vote_events
GROUP BY ALL
