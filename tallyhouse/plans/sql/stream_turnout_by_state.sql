SELECT country, state, count(*) AS registered,
    count(*) FILTER (voter_id IN (SELECT voter_id FROM vote_events)) AS voted,
    count(*) FILTER (voter_id IN (SELECT voter_id FROM vote_events)) / count(*) AS turnout
FROM roll
GROUP BY country, state
