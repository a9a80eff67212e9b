SELECT candidate_id, candidate_name, party, voter_gender, total AS votes,
    msg_time AS updated_at, msg_partition, msg_offset
FROM tally_events
WHERE topic = 'votes_by_gender' AND total IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY candidate_id, candidate_name, party, voter_gender ORDER BY arrival DESC
) = 1
