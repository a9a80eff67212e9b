SELECT msg_partition, msg_offset, msg_time, candidate_id, candidate_name, party, total AS votes,
    total - coalesce(lag(total) OVER own, 0) AS delta,
    coalesce(total < lag(total) OVER own, false) AS went_back
FROM tally_events
WHERE topic = 'votes_per_candidate' AND total IS NOT NULL
WINDOW own AS (PARTITION BY candidate_id, candidate_name, party ORDER BY arrival)
