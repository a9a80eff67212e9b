SELECT seq, status_code, voter_id, reason, CASE reason WHEN 'repeated' THEN first_seq END AS kept_seq
FROM (
    SELECT seq, status_code, voter_id,
        min(seq) FILTER (fault IS NULL) OVER (PARTITION BY voter_id) AS first_seq,
        CASE WHEN fault IS NOT NULL THEN fault
            WHEN voter_id IN (SELECT voter_id FROM voters) THEN 'already_registered'
            WHEN seq > first_seq THEN 'repeated' END AS reason
    FROM applicants
    WHERE kind = 'voter'
)
WHERE reason IS NOT NULL
