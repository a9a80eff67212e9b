SELECT country, state, candidate_id AS winner_id, candidate_name AS winner_name,
    total AS winner_votes,
    lead(candidate_id) OVER race AS runner_up_id,
    lead(total) OVER race AS runner_up_votes,
    total - lead(total) OVER race AS margin,
    (sum(total) OVER (PARTITION BY country, state))::BIGINT AS total_votes
FROM (
    SELECT country, state, candidate_id, candidate_name, coalesce(sum(vote), 0)::BIGINT AS total
    FROM known_votes
    WHERE country IS NOT NULL
    GROUP BY ALL
)
WINDOW race AS (PARTITION BY country, state ORDER BY total DESC, candidate_id)
QUALIFY row_number() OVER race = 1
