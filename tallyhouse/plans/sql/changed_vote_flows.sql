SELECT choices[1] AS first_candidate_id, choices[-1] AS last_candidate_id, count(*) AS voters
FROM (
    SELECT list(candidate_id ORDER BY seq) AS choices
    FROM ballots
    WHERE length(voter_id) <= 255 AND coalesce(length(candidate_id), 0) <= 255
    GROUP BY voter_id
)
WHERE first_candidate_id IS DISTINCT FROM last_candidate_id
GROUP BY ALL
