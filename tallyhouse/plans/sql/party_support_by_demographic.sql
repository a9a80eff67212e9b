SELECT age_band, gender, party, n AS ballots,
    n / sum(n) OVER (PARTITION BY age_band, gender) AS share,
    share / (sum(n) OVER (PARTITION BY party) / sum(n) OVER ()) AS lift
FROM (SELECT age_band, gender, party, count(*) AS n FROM known_votes GROUP BY ALL)
