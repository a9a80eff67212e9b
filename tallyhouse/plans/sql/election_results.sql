SELECT candidate_id, candidate_name, party, total AS votes,
    total / nullif(sum(total) OVER (), 0) AS share,
    (rank() OVER (ORDER BY total DESC))::INTEGER AS standing,
    max(total) OVER () - total AS behind_leader,
    if(party IS NULL, total, sum(total) OVER (PARTITION BY party))::BIGINT AS party_votes
FROM (
    SELECT candidate_id, candidate_name, party, coalesce(sum(vote), 0)::BIGINT AS total
    FROM candidates LEFT JOIN votes USING (candidate_id)
    GROUP BY ALL
)
