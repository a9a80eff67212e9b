WITH readings AS (
    SELECT 'voter_messages' AS source, msg_partition, count(*) AS n FROM voter_messages GROUP BY ALL
    UNION ALL SELECT 'vote_messages', msg_partition, count(*) FROM vote_messages GROUP BY ALL
    UNION ALL SELECT topic, msg_partition, count(*) FROM tally_messages GROUP BY ALL
)
SELECT source, msg_partition, count(*) AS messages, max(n) - count(*) AS read_again,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    max(octet_length(msg_value))::INTEGER AS largest_value_bytes,
    count(*) / avg(count(*)) OVER (PARTITION BY source) AS imbalance
FROM all_messages JOIN readings USING (source, msg_partition)
GROUP BY source, msg_partition
