SELECT candidate_id, candidate_name, party,
    (sum(vote) FILTER (msg_time < TIMESTAMP '2024-03-10'))::BIGINT AS backlog_votes,
    sum(vote)::BIGINT AS votes
FROM vote_events
GROUP BY ALL
