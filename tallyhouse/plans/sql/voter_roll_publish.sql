SELECT voter_id AS msg_key, to_json(voters)::TEXT AS msg_json, 7 AS field_count, *
FROM voters
