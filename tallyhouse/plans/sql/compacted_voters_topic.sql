SELECT msg_partition, msg_offset, msg_time, msg_key, md5(msg_value) AS value_md5, size AS kept_bytes,
    count(*) OVER slot - 1 AS removed, (sum(size) OVER slot - size)::BIGINT AS bytes_saved
FROM (
    SELECT DISTINCT *, strlen(msg_key) + coalesce(octet_length(msg_value), 0) AS size
    FROM voter_messages WHERE msg_key IS NOT NULL
)
WINDOW slot AS (PARTITION BY msg_partition, msg_key)
QUALIFY msg_offset = max(msg_offset) OVER slot
