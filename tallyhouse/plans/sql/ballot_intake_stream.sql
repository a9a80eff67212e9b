SELECT seq, voter_id, voter_name, voter_age, voter_gender, email, phone, address,
    candidate_id, candidate_name, candidate_age, candidate_gender, party, image_url,
    date_trunc('second', voting_time) AS voting_time, vote
FROM admitted_ballots LEFT JOIN voters USING (voter_id) LEFT JOIN candidates USING (candidate_id)
