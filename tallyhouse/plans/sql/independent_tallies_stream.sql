SELECT 'votes_per_candidate' AS topic, candidate_id, candidate_name, party, NULL::TEXT AS voter_gender,
    (sum(vote) FILTER (msg_time < '2024-03-10'))::BIGINT AS votes_at_stop, sum(vote)::BIGINT AS votes
FROM vote_events
GROUP BY ALL
UNION ALL
SELECT 'votes_by_gender', candidate_id, candidate_name, party, voter_gender,
    (sum((candidate_id IS NOT NULL)::INTEGER) FILTER (msg_time < '2024-03-09'))::BIGINT,
    count(candidate_id)
FROM vote_events
GROUP BY ALL
