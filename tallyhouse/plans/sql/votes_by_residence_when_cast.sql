SELECT CASE WHEN len(pieces) >= 4 THEN pieces[-1] END AS country,
    CASE WHEN len(pieces) >= 4 THEN pieces[-2] END AS state, candidate_id,
    coalesce(sum(vote) FILTER (NOT is_now), 0)::BIGINT AS votes_then,
    coalesce(sum(vote) FILTER (is_now), 0)::BIGINT AS votes_now
FROM (
    SELECT v.candidate_id, v.vote, is_now,
        string_split(if(m.voter_id IS NULL, r.address, m.address), ', ') AS pieces
    FROM (SELECT *, unnest([false, true]) AS is_now FROM votes) v
    LEFT JOIN voters r ON r.voter_id = v.voter_id
    LEFT JOIN voter_events m
        ON m.voter_id = v.voter_id AND m.msg_time <= if(is_now, 'infinity'::TIMESTAMP, v.voting_time)
    QUALIFY v.voter_id IS NULL
        OR row_number() OVER (PARTITION BY v.voter_id, is_now ORDER BY arrival DESC) = 1
)
GROUP BY ALL
