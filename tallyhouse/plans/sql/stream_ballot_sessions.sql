SELECT voter_id, min(voting_time) AS first_time, max(voting_time) AS last_time,
    count(*) AS attempts, min(seq) AS first_seq
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY voter_id ORDER BY voting_time) AS burst
    FROM (
        SELECT *, voting_time - INTERVAL 300 SECOND
            > lag(voting_time) OVER (PARTITION BY voter_id ORDER BY voting_time) AS after_gap
        FROM ballots
        WHERE voter_id IS NOT NULL AND voting_time IS NOT NULL
    )
)
GROUP BY voter_id, burst
HAVING count(*) >= 2
