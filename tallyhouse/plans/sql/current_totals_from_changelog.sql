SELECT topic, candidate_id, candidate_name, party, voter_gender,
    last(total ORDER BY arrival) AS votes, max(msg_time) AS updated_at, count(*) AS updates
FROM tally_events
GROUP BY ALL
