SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, party, count(*) AS messages,
    count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share
FROM (
    SELECT party,
        time_bucket(INTERVAL 15 MINUTE, voting_time) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM vote_events
    WHERE voting_time IS NOT NULL AND party IS NOT NULL
)
GROUP BY window_start, party
