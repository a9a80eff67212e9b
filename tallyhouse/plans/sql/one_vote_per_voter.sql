SELECT seq, candidate_id, voter_id, voting_time, vote,
    CASE WHEN too_long THEN 'too_long'
        WHEN voter_id IS NULL OR seq = first_seq THEN 'accepted' ELSE 'repeat' END AS verdict,
    CASE verdict WHEN 'repeat' THEN first_seq END AS winning_seq
FROM (
    SELECT *, greatest(length(voter_id), length(candidate_id), 0) > 255 AS too_long,
        min(seq) FILTER (NOT too_long) OVER (PARTITION BY voter_id) AS first_seq
    FROM ballots
)
