SELECT voter_id, count(*) AS attempts, min(seq) AS first_seq,
    count(DISTINCT candidate_id) AS distinct_candidates,
    first(candidate_id ORDER BY seq) AS first_candidate_id,
    last(candidate_id ORDER BY seq) AS last_candidate_id,
    count(*) FILTER (switched) AS switches,
    min(voting_time) AS earliest_time, max(voting_time) AS latest_time
FROM (
    SELECT *, row_number() OVER own > 1
        AND candidate_id IS DISTINCT FROM lag(candidate_id) OVER own AS switched
    FROM ballots
    WHERE voter_id IS NOT NULL
    WINDOW own AS (PARTITION BY voter_id ORDER BY seq)
)
GROUP BY voter_id
HAVING count(*) > 1
