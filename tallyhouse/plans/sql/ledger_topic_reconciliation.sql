SELECT voter_id,
    CASE WHEN t.voter_id IS NULL THEN 'ledger_only'
        WHEN l.voter_id IS NULL THEN 'topic_only'
        WHEN l.candidate_id IS DISTINCT FROM t.candidate_id
            OR l.voting_time IS DISTINCT FROM t.voting_time
            OR l.vote IS DISTINCT FROM t.vote THEN 'differs' END AS finding,
    l.candidate_id AS ledger_candidate_id, t.candidate_id AS topic_candidate_id,
    l.voting_time AS ledger_time, t.voting_time AS topic_time,
    l.vote AS ledger_vote, t.vote AS topic_vote, coalesce(t.sent, 0) AS messages
FROM (SELECT * FROM votes WHERE voter_id IS NOT NULL) l
FULL JOIN (
    SELECT *, count(*) OVER (PARTITION BY voter_id) AS sent
    FROM vote_events
    WHERE voter_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY arrival) = 1
) t USING (voter_id)
WHERE finding IS NOT NULL
