SELECT candidate_id, candidate_name, party,
    count(*) AS votes, count(*) AS gender_votes, count(*) AS ledger_votes
FROM (
    SELECT DISTINCT voter_id,
        ('0x' || md5('42:' || voter_id)[:8])::BIGINT
            % (SELECT count(*) FROM seeded_candidates) AS line
    FROM applicants
    WHERE kind = 'voter' AND fault IS NULL
)
JOIN (
    SELECT *, row_number() OVER (ORDER BY candidate_id) - 1 AS line FROM seeded_candidates
) USING (line)
GROUP BY ALL
