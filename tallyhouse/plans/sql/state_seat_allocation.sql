WITH totals AS (
    SELECT country, state, party, sum(vote)::BIGINT AS votes
    FROM known_votes
    WHERE country IS NOT NULL AND party IS NOT NULL
    GROUP BY ALL
    HAVING sum(vote) > 0
)
SELECT country, state, party, votes, count(*) FILTER (turn <= 10) AS seats
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY country, state ORDER BY votes / divisor DESC, party) AS turn
    FROM (SELECT *, unnest(range(1, 11)) AS divisor FROM totals)
)
GROUP BY ALL
