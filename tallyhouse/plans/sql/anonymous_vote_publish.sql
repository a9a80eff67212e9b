SELECT candidate_id, candidate_name, party, voter_gender, vote,
    date_trunc('hour', voting_time) AS voting_hour
FROM vote_events
WHERE doc IS NOT NULL
