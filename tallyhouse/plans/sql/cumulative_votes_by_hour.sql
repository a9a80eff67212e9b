WITH hourly AS (
    SELECT date_trunc('hour', voting_time) AS hour_start, candidate_id, sum(vote) AS total
    FROM votes SEMI JOIN candidates USING (candidate_id)
    WHERE voting_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY hour_start ORDER BY running_votes DESC))::INTEGER AS standing
FROM (
    SELECT hour_start, candidate_id, coalesce(total, 0)::BIGINT AS votes,
        coalesce(sum(total) OVER (PARTITION BY candidate_id ORDER BY hour_start), 0)::BIGINT
            AS running_votes
    FROM (
        SELECT *, unnest((SELECT list(candidate_id) FROM candidates)) AS candidate_id
        FROM (SELECT DISTINCT hour_start FROM hourly)
    )
    LEFT JOIN hourly USING (hour_start, candidate_id)
)
