SELECT table_name, count(present) AS row_count, count(DISTINCT id) AS distinct_ids,
    coalesce(sum(('0x' || md5(id)[:8])::BIGINT), 0)::BIGINT AS id_checksum
FROM (VALUES ('candidates'), ('voters'), ('votes')) AS names (table_name)
LEFT JOIN (
    SELECT 'candidates' AS table_name, candidate_id AS id, true AS present FROM candidates
    UNION ALL SELECT 'voters', voter_id, true FROM voters
    UNION ALL SELECT 'votes', voter_id, true FROM votes
) USING (table_name)
GROUP BY ALL
