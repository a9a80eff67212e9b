SELECT voter_id AS msg_key, voter_id, voter_name, voter_age, voter_gender, email, phone, address,
    candidate_id, candidate_name, candidate_age, candidate_gender, party, image_url,
    strftime(voting_time, '%Y-%m-%d %H:%M:%S') AS voting_time, vote
FROM (SELECT * FROM votes ANTI JOIN vote_events USING (voter_id) WHERE voter_id IS NOT NULL)
LEFT JOIN voters USING (voter_id)
LEFT JOIN candidates USING (candidate_id)
