SELECT country, state, candidate_id AS leader_id,
    total - greatest(lead(total) OVER race, 0) AS lead_votes,
    outstanding, lead_votes > outstanding AS called
FROM (
    SELECT country, state, candidate_id, coalesce(sum(vote), 0)::BIGINT AS total
    FROM known_votes
    GROUP BY ALL
)
JOIN (
    SELECT country, state, count(*) FILTER (NOT has_voted) AS outstanding FROM roll GROUP BY ALL
) USING (country, state)
WINDOW race AS (PARTITION BY country, state ORDER BY total DESC, candidate_id)
QUALIFY row_number() OVER race = 1
