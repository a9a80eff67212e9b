SELECT voter_id, first_candidate_id, first_at,
    candidate_id AS other_candidate_id, msg_time AS conflict_at
FROM (
    SELECT *, first_value(candidate_id) OVER own AS first_candidate_id,
        first_value(msg_time) OVER own AS first_at
    FROM vote_events
    WHERE voter_id IS NOT NULL AND candidate_id IS NOT NULL
    WINDOW own AS (PARTITION BY voter_id ORDER BY arrival)
)
WHERE candidate_id <> first_candidate_id
QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY arrival) = 1
