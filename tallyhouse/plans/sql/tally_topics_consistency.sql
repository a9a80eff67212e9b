SELECT candidate_id, candidate_name, party,
    (sum(total) FILTER (topic = 'votes_per_candidate'))::BIGINT AS candidate_total,
    (sum(total) FILTER (topic = 'votes_by_gender'))::BIGINT AS gender_total,
    candidate_total - gender_total AS difference,
    difference IS NOT DISTINCT FROM 0 AS agrees
FROM (
    SELECT * FROM tally_events
    WHERE candidate_id IS NOT NULL AND total IS NOT NULL
        AND topic IN ('votes_per_candidate', 'votes_by_gender')
    QUALIFY row_number() OVER (
        PARTITION BY topic, candidate_id, candidate_name, party,
            CASE topic WHEN 'votes_by_gender' THEN voter_gender END
        ORDER BY arrival DESC
    ) = 1
)
GROUP BY candidate_id, candidate_name, party
