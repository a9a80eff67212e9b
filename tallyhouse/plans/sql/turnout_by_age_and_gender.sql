SELECT age_band, gender, count(*) AS registered, count(*) FILTER (has_voted) AS voted,
    voted / registered AS turnout
FROM roll
GROUP BY CUBE (age_band, gender)
HAVING registered > 0
