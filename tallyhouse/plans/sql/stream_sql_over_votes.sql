SELECT party, candidate_gender, voter_gender,
    count(*) AS events, sum(vote)::BIGINT AS votes, avg(voter_age) AS mean_age
FROM vote_events
WHERE candidate_id IS NOT NULL AND voter_age BETWEEN 18 AND 29
GROUP BY ALL
