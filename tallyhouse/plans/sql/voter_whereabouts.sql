SELECT *, count(*) AS voters
FROM (
    SELECT
        EXISTS (FROM voters WHERE voter_id = id) AS on_roll,
        EXISTS (FROM voter_events WHERE voter_id = id) AS on_voters_topic,
        EXISTS (FROM ballots WHERE voter_id = id) AS in_ballots,
        EXISTS (FROM votes WHERE voter_id = id) AS in_ledger,
        EXISTS (FROM vote_events WHERE voter_id = id) AS on_votes_topic
    FROM (
        SELECT voter_id AS id FROM voters
        UNION SELECT voter_id FROM voter_events
        UNION SELECT voter_id FROM ballots
        UNION SELECT voter_id FROM votes
        UNION SELECT voter_id FROM vote_events
    )
    WHERE id IS NOT NULL
)
GROUP BY ALL
