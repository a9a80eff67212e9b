SELECT allowed_seconds, candidate_id,
    count(*) AS lost_messages, coalesce(sum(vote), 0)::BIGINT AS lost_votes
FROM (
    SELECT candidate_id, vote, voting_time, unnest([60, 300, 900, 3600, 21600]) AS allowed_seconds,
        max(voting_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS newest
    FROM vote_events
)
WHERE date_diff('second', voting_time, newest) > allowed_seconds
GROUP BY ALL
