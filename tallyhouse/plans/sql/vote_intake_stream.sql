SELECT msg_partition, msg_offset,
    voter_id, voter_name, voter_age, voter_gender, email, phone, address,
    candidate_id, candidate_name, candidate_age, candidate_gender, party, image_url,
    voting_time, 1 AS vote
FROM intake_votes
