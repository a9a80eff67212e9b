SELECT candidate_id, candidate_name, party, total AS votes,
    (rank() OVER (ORDER BY total DESC))::INTEGER AS standing,
    concat_ws('-', topic, msg_partition, msg_offset) AS doc_id, msg_time AS updated_at
FROM (
    SELECT * FROM tally_events
    WHERE topic = 'votes_per_candidate' AND candidate_id IS NOT NULL AND total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY arrival DESC) = 1
)
