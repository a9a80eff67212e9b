WITH early AS (
    SELECT * FROM known_votes WHERE voting_time < TIMESTAMP '2024-03-09 12:00:00' AND country IS NOT NULL
),
states AS (
    SELECT *, size / sum(size) OVER () AS weight
    FROM (SELECT country, state, count(*) AS reported FROM early GROUP BY ALL)
    JOIN (SELECT country, state, count(*) AS size FROM roll GROUP BY ALL) USING (country, state)
)
SELECT candidate_id, count(worth) AS counted,
    count(worth) / nullif((SELECT count(*) FROM early), 0) AS counted_share,
    CASE WHEN EXISTS (FROM early) THEN coalesce(sum(worth), 0) END AS projected_share
FROM candidates
LEFT JOIN (
    SELECT candidate_id, weight / reported AS worth FROM early JOIN states USING (country, state)
) USING (candidate_id)
GROUP BY candidate_id
