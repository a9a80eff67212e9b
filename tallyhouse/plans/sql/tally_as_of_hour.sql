WITH published AS (
    SELECT * FROM tally_events
    WHERE topic = 'votes_per_candidate' AND candidate_id IS NOT NULL AND total IS NOT NULL
)
SELECT *, (rank() OVER (PARTITION BY as_of ORDER BY votes DESC))::INTEGER AS standing
FROM (
    SELECT as_of, candidate_id, candidate_name, party,
        arg_max(total, arrival) AS votes, max(msg_time) AS updated_at
    FROM (SELECT DISTINCT date_trunc('hour', msg_time) + INTERVAL 1 HOUR AS as_of FROM published)
    JOIN published ON msg_time < as_of
    GROUP BY ALL
)
