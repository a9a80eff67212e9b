SELECT l.candidate_id, l.voter_id, voting_time, vote,
    v.voter_id IS NULL AS unknown_voter,
    c.candidate_id IS NULL AS unknown_candidate,
    coalesce(voter_age < 18, false) AS underage,
    voting_time IS NULL AS missing_time,
    vote IS DISTINCT FROM 1 AS odd_weight
FROM votes l
LEFT JOIN voters v ON v.voter_id = l.voter_id
LEFT JOIN candidates c ON c.candidate_id = l.candidate_id
WHERE unknown_voter OR unknown_candidate OR underage OR missing_time OR odd_weight
