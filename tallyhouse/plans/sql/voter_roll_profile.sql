WITH names AS (
    SELECT ['voter_id', 'voter_name', 'voter_age', 'voter_gender', 'email', 'phone', 'address'] AS list
),
counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (
        SELECT unnest((FROM names)) AS column_name,
            unnest([voter_id, voter_name, voter_age::TEXT, voter_gender, email, phone, address])
                AS value
        FROM voters
    )
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
    count(value) AS distinct_count, max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(n) FILTER (value IS NOT NULL) AS top_count
FROM (SELECT unnest(list) AS column_name FROM names) LEFT JOIN counts USING (column_name)
GROUP BY column_name
