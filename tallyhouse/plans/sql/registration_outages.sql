SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS failures,
    count(*) FILTER (status_code IS NULL) AS timeouts,
    first(status_code ORDER BY alike DESC, status_code) FILTER (status_code IS NOT NULL)
        AS main_status
FROM (
    SELECT *, count(*) OVER (PARTITION BY successes, status_code) AS alike
    FROM (
        SELECT seq, status_code, count(*) FILTER (status_code = 200) OVER (ORDER BY seq) AS successes
        FROM voter_responses
    )
    WHERE status_code IS DISTINCT FROM 200
)
GROUP BY successes
HAVING count(*) >= 3
