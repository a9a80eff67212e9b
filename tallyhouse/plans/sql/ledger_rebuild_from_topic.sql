SELECT msg_partition, msg_offset, candidate_id, voter_id, voting_time,
    CASE WHEN json_exists(doc, 'vote') THEN vote ELSE 0 END AS vote
FROM vote_events
WHERE json_exists(doc, 'voter_id') AND greatest(length(voter_id), length(candidate_id), 0) <= 255
QUALIFY voter_id IS NULL OR row_number() OVER (PARTITION BY voter_id ORDER BY arrival) = 1
