SELECT address, count(*) AS registered,
    count(DISTINCT replace(lower(voter_name), ' ', '')) AS distinct_names,
    count(*) FILTER (has_voted) AS voted
FROM roll
WHERE country IS NOT NULL
GROUP BY address
HAVING count(*) > 5
