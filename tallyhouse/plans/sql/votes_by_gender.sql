SELECT candidate_id, candidate_name, party, voter_gender, count(candidate_id) AS votes
FROM votes LEFT JOIN voters USING (voter_id) LEFT JOIN candidates USING (candidate_id)
GROUP BY ALL
