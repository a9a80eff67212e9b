SELECT CASE grouping(country, state, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END AS level,
    country, state, city, count(*) AS registered, count(*) FILTER (has_voted) AS voted,
    voted / registered AS turnout
FROM roll
GROUP BY ROLLUP (country, state, city)
HAVING registered > 0
