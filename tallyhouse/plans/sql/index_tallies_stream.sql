SELECT concat_ws('-', topic, msg_partition, msg_offset) AS doc_id,
    candidate_id, candidate_name, party, total AS votes,
    coalesce(array_to_string(list_sort(list_distinct(json_keys(doc))), ','), '') AS field_names,
    text AS body
FROM tally_events
WHERE topic = 'votes_per_candidate'
