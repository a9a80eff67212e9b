SELECT party,
    CASE WHEN v.voter_id IS NULL THEN 'unknown'
        WHEN e.address IS NOT DISTINCT FROM v.address THEN 'same' ELSE 'differs' END AS roll_status,
    count(*) AS votes, max(voting_time) AS last_vote_at
FROM intake_votes e LEFT JOIN voters v ON e.voter_id = v.voter_id
GROUP BY ALL
