WITH counts AS (
    SELECT country, state, city, candidate_id, count(*) AS n
    FROM known_votes
    WHERE country IS NOT NULL
    GROUP BY ALL
)
SELECT country, state, city, candidate_id,
    CASE WHEN n >= 5 THEN n END AS ballots, coalesce(n, 0) < 5 AS suppressed
FROM (
    SELECT *, unnest((SELECT list(candidate_id) FROM candidates)) AS candidate_id
    FROM (SELECT DISTINCT country, state, city FROM counts)
)
LEFT JOIN counts USING (country, state, city, candidate_id)
