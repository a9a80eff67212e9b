SELECT candidate_id, minute_start, n AS ballots,
    coalesce(sum(n) OVER (
        PARTITION BY candidate_id ORDER BY minute_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ), 0)::BIGINT AS prior_hour_ballots
FROM (
    SELECT candidate_id, date_trunc('minute', voting_time) AS minute_start, count(*) AS n
    FROM votes
    WHERE candidate_id IS NOT NULL AND voting_time IS NOT NULL
    GROUP BY ALL
)
QUALIFY n >= 5 AND 12 * n > prior_hour_ballots
