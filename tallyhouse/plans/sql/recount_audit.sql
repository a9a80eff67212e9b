SELECT candidate_id,
    coalesce(sum(vote) FILTER (streamed), 0)::BIGINT AS streamed_votes,
    coalesce(sum(vote) FILTER (recounted), 0)::BIGINT AS recounted_votes,
    coalesce(sum(vote) FILTER (NOT streamed), 0)::BIGINT AS ledger_votes,
    streamed_votes - recounted_votes AS overcount,
    recounted_votes - ledger_votes AS ledger_gap
FROM (
    SELECT candidate_id, vote, true AS streamed,
        voter_id IS NULL OR row_number() OVER (PARTITION BY voter_id ORDER BY arrival) = 1
            AS recounted
    FROM vote_events
    UNION ALL
    SELECT candidate_id, vote, false, false FROM votes
)
GROUP BY candidate_id
