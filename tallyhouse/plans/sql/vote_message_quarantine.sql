SELECT msg_partition, msg_offset, msg_key,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN text IS NULL THEN 'bad_encoding'
        WHEN doc IS NULL THEN 'not_object'
        WHEN voter_id IS NULL THEN 'no_voter'
        WHEN candidate_id IS NULL THEN 'no_candidate'
        WHEN (voter_age IS NULL AND (doc ->> 'voter_age') IS NOT NULL)
            OR (candidate_age IS NULL AND (doc ->> 'candidate_age') IS NOT NULL)
            OR (vote IS NULL AND (doc ->> 'vote') IS NOT NULL) THEN 'bad_type'
        WHEN voting_time IS NULL THEN 'bad_time'
        WHEN msg_key IS DISTINCT FROM voter_id THEN 'key_mismatch' END AS reason,
    coalesce(octet_length(msg_value), 0)::INTEGER AS value_bytes
FROM vote_events
WHERE reason IS NOT NULL
