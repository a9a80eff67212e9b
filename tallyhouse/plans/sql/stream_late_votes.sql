SELECT *, date_diff('second', voting_time, newest_seen) AS seconds_late
FROM (
    SELECT msg_partition, msg_offset, voter_id, candidate_id, voting_time,
        max(voting_time) OVER (
            PARTITION BY msg_partition ORDER BY msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_seen
    FROM vote_events
    WHERE voting_time IS NOT NULL
)
WHERE seconds_late > 60
