SELECT 'votes_per_candidate' AS topic, candidate_id, candidate_name, party,
    NULL::TEXT AS voter_gender, sum(vote)::BIGINT AS votes
FROM vote_events
GROUP BY ALL
UNION ALL
SELECT 'votes_by_gender', candidate_id, candidate_name, party, voter_gender, count(candidate_id)
FROM vote_events
GROUP BY ALL
