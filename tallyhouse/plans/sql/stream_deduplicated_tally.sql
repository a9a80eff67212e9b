SELECT candidate_id, candidate_name, party, count(*) AS messages, sum(vote)::BIGINT AS votes
FROM (
    SELECT * FROM vote_events
    QUALIFY voter_id IS NULL OR row_number() OVER (PARTITION BY voter_id ORDER BY arrival) = 1
)
GROUP BY ALL
