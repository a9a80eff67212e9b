SELECT candidate_id, candidate_name, party, sum(vote)::BIGINT AS votes
FROM vote_events
GROUP BY ALL
