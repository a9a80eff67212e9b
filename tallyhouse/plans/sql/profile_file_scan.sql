SELECT file_name, doc IS NULL AS corrupt, seq, status_code,
    CASE json_type(doc, 'results') WHEN 'ARRAY'
        THEN json_array_length(doc, 'results')::INTEGER END AS result_count,
    uuid, first_name, last_name, age, street_number, city
FROM people
WHERE kind = 'line' AND trim(line_text, ' ') <> ''
