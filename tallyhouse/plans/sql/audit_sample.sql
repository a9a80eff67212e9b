SELECT candidate_id, voter_id, voting_time, vote,
    row_number() OVER (PARTITION BY candidate_id ORDER BY md5('audit:' || voter_id), voter_id)
        AS draw_no,
    count(*) OVER (PARTITION BY candidate_id) AS stratum_size
FROM votes
WHERE voter_id IS NOT NULL
QUALIFY draw_no <= (stratum_size + 99) // 100
