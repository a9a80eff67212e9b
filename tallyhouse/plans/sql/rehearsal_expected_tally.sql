SELECT candidate_id, candidate_name, party, voter_gender, count(*) AS votes
FROM (
    SELECT voter_gender,
        ('0x' || md5('42:' || voter_id)[:8])::BIGINT % (SELECT count(*) FROM candidates) AS line
    FROM voters
)
JOIN (SELECT *, row_number() OVER (ORDER BY candidate_id) - 1 AS line FROM candidates) USING (line)
GROUP BY ALL
