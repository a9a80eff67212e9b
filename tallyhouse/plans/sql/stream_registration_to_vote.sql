SELECT r.msg_partition, r.msg_offset, r.msg_key, r.msg_time AS registered_at,
    count(v.msg_time) AS matches, min(v.msg_time) AS first_vote_at,
    (epoch_us(min(v.msg_time)) - epoch_us(r.msg_time)) // 1000 AS wait_ms
FROM (SELECT DISTINCT * FROM voter_messages WHERE msg_key IS NOT NULL) r
LEFT JOIN vote_messages v
    ON v.msg_key = r.msg_key AND v.msg_time BETWEEN r.msg_time AND r.msg_time + INTERVAL 1 HOUR
GROUP BY r.msg_partition, r.msg_offset, r.msg_key, r.msg_time
