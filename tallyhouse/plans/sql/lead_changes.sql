WITH steps AS (
    SELECT voting_time, candidate_id, coalesce(sum(vote), 0) AS step
    FROM votes SEMI JOIN candidates USING (candidate_id)
    WHERE voting_time IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT *, sum(step) OVER (PARTITION BY candidate_id ORDER BY voting_time) AS total
    FROM (
        SELECT *, unnest((SELECT list(candidate_id) FROM candidates)) AS candidate_id
        FROM (SELECT DISTINCT voting_time FROM steps)
    )
    LEFT JOIN steps USING (voting_time, candidate_id)
),
leaders AS (
    SELECT voting_time AS changed_at, candidate_id AS leader_id, total::BIGINT AS leader_votes
    FROM totals
    WHERE total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY voting_time ORDER BY total DESC, candidate_id) = 1
)
SELECT *, lag(leader_id) OVER (ORDER BY changed_at) AS previous_leader_id
FROM leaders
QUALIFY leader_id IS DISTINCT FROM previous_leader_id
