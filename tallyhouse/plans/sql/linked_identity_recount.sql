SELECT candidate_id, candidate_name, party,
    coalesce(sum(vote), 0)::BIGINT AS votes,
    coalesce(sum(vote) FILTER (kept), 0)::BIGINT AS kept_votes,
    coalesce(sum(vote) FILTER (NOT kept), 0)::BIGINT AS suspect_votes
FROM candidates
LEFT JOIN (
    SELECT candidate_id, vote,
        cluster_id IS NULL
            OR row_number() OVER (PARTITION BY cluster_id ORDER BY voting_time NULLS LAST, voter_id) = 1
            AS kept
    FROM votes SEMI JOIN candidates USING (candidate_id) LEFT JOIN clusters USING (voter_id)
) USING (candidate_id)
GROUP BY ALL
