SELECT seen.*,
    CASE WHEN c.candidate_id IS NULL THEN 'unlisted'
        WHEN c.candidate_name IS NOT DISTINCT FROM seen.candidate_name
            AND c.party IS NOT DISTINCT FROM seen.party THEN 'current'
        ELSE 'variant' END AS finding,
    count(*) OVER (PARTITION BY seen.candidate_id) AS variants
FROM (
    SELECT candidate_id, candidate_name, party,
        count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
    FROM vote_events
    WHERE candidate_id IS NOT NULL
    GROUP BY ALL
) seen
LEFT JOIN candidates c ON c.candidate_id = seen.candidate_id
