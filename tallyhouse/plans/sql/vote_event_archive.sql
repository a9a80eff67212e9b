SELECT msg_partition, msg_offset, msg_time, msg_key, doc IS NOT NULL AS readable,
    voter_id, voter_name, voter_age, voter_gender, email, phone, address,
    candidate_id, candidate_name, candidate_age, candidate_gender, party, image_url,
    voting_time, vote, voting_time::DATE AS vote_date
FROM vote_events
