WITH named AS (
    SELECT voter_id, address, voter_age, replace(lower(voter_name), ' ', '') AS name
    FROM roll
    WHERE country IS NOT NULL
),
-- levenshtein counts bytes, so each pair is first respelt with one byte per code point.
spelt AS (
    SELECT a.voter_id AS voter_id_a, b.voter_id AS voter_id_b,
        regexp_extract_all(a.name, '(?s).') AS one, regexp_extract_all(b.name, '(?s).') AS other,
        list_distinct(one || other) AS letters
    FROM named a JOIN named b USING (address, voter_age)
    WHERE a.voter_id < b.voter_id AND a.name IS NOT NULL AND b.name IS NOT NULL
)
SELECT voter_id_a, voter_id_b,
    levenshtein(
        coalesce(array_to_string([chr(list_position(letters, x)) FOR x IN one], ''), ''),
        coalesce(array_to_string([chr(list_position(letters, x)) FOR x IN other], ''), '')
    )::INTEGER AS name_distance
FROM spelt
WHERE name_distance <= 2
