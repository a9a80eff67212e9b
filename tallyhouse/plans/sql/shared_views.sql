-- Views that the definitions in this folder share. Each definition is appended to this text.
WITH RECURSIVE
all_messages AS (
    SELECT 'voter_messages' AS source, * FROM voter_messages
    UNION BY NAME SELECT 'vote_messages' AS source, * FROM vote_messages
    UNION BY NAME SELECT topic AS source, * EXCLUDE (topic) FROM tally_messages
),
-- Each message once. doc is null unless the value is one UTF-8 JSON object.
documents_of_topics AS (
    SELECT *, (msg_time, msg_partition, msg_offset) AS arrival,
        CASE WHEN json_type(try_cast(text AS JSON)) = 'OBJECT' THEN try_cast(text AS JSON) END AS doc
    FROM (SELECT *, try(decode(msg_value)) AS text FROM all_messages)
),
decoded AS (
    SELECT *,
        doc ->> 'voter_id' AS voter_id,
        doc ->> 'voter_name' AS voter_name,
        CASE WHEN json_type(doc, 'voter_age') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'voter_age' AS INTEGER) END AS voter_age,
        doc ->> 'voter_gender' AS voter_gender,
        doc ->> 'email' AS email,
        doc ->> 'phone' AS phone,
        doc ->> 'address' AS address,
        doc ->> 'candidate_id' AS candidate_id,
        doc ->> 'candidate_name' AS candidate_name,
        CASE WHEN json_type(doc, 'candidate_age') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'candidate_age' AS INTEGER) END AS candidate_age,
        doc ->> 'candidate_gender' AS candidate_gender,
        doc ->> 'party' AS party,
        doc ->> 'image_url' AS image_url,
        CASE WHEN regexp_full_match(doc ->> 'voting_time', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(doc ->> 'voting_time', '%Y-%m-%d %H:%M:%S') END AS voting_time,
        CASE WHEN json_type(doc, 'vote') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'vote' AS INTEGER) END AS vote,
        CASE WHEN json_type(doc, 'votes') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'votes' AS BIGINT) END AS total
    FROM documents_of_topics
),
voter_events AS (SELECT * FROM decoded WHERE source = 'voter_messages'),
vote_events AS (SELECT * FROM decoded WHERE source = 'vote_messages'),
tally_events AS (
    SELECT source AS topic, * FROM decoded
    WHERE source NOT IN ('voter_messages', 'vote_messages') AND doc IS NOT NULL
),
-- The roll with each voter's place, demographic groups, and whether they are in the ledger.
roll AS (
    SELECT * EXCLUDE (pieces),
        CASE WHEN len(pieces) >= 4 THEN pieces[-1] END AS country,
        CASE WHEN len(pieces) >= 4 THEN pieces[-2] END AS state,
        CASE WHEN len(pieces) >= 4 THEN pieces[-3] END AS city,
        CASE WHEN voter_age >= 65 THEN '65+' WHEN voter_age >= 45 THEN '45-64'
            WHEN voter_age >= 30 THEN '30-44' WHEN voter_age >= 18 THEN '18-29'
            ELSE 'other' END AS age_band,
        CASE lower(trim(voter_gender, ' ')) WHEN 'female' THEN 'female' WHEN 'male' THEN 'male'
            ELSE 'other' END AS gender,
        coalesce(voter_id IN (SELECT voter_id FROM votes), false) AS has_voted
    FROM (SELECT *, string_split(address, ', ') AS pieces FROM voters)
),
known_votes AS (SELECT * FROM votes JOIN roll USING (voter_id) JOIN candidates USING (candidate_id)),
-- The first person of each typed response and of each landed line.
people AS (
    SELECT kind, seq AS position, seq, status_code, attempt, slot, p IS NOT NULL AS has_person,
        p.login.uuid AS uuid, p.name.first AS first_name, p.name.last AS last_name,
        p.dob.age AS age, p.gender AS gender, p.email AS email, p.phone AS phone,
        p.picture.large AS image_url, p.location.street.number AS street_number,
        p.location.street.name AS street, p.location.city AS city, p.location.state AS state,
        p.location.country AS country
    FROM (
        SELECT 'voter' AS kind, *, results[1] AS p FROM voter_responses
        UNION ALL BY NAME SELECT 'candidate' AS kind, *, results[1] AS p FROM candidate_responses
    )
    UNION ALL BY NAME
    SELECT 'line' AS kind, line_id AS position, file_name, line_text, doc,
        CASE WHEN json_type(doc, 'seq') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'seq' AS BIGINT) END AS seq,
        CASE WHEN json_type(doc, 'status_code') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'status_code' AS INTEGER) END AS status_code,
        p IS NOT NULL AS has_person, p ->> '$.login.uuid' AS uuid,
        p ->> '$.name.first' AS first_name, p ->> '$.name.last' AS last_name,
        CASE WHEN json_type(p, '$.dob.age') LIKE '%BIGINT'
            THEN try_cast(p ->> '$.dob.age' AS INTEGER) END AS age,
        p ->> 'gender' AS gender, p ->> 'email' AS email, p ->> 'phone' AS phone,
        CASE WHEN json_type(p, '$.location.street.number') LIKE '%BIGINT'
            THEN try_cast(p ->> '$.location.street.number' AS INTEGER) END AS street_number,
        p ->> '$.location.street.name' AS street, p ->> '$.location.city' AS city,
        p ->> '$.location.state' AS state, p ->> '$.location.country' AS country
    FROM (
        SELECT *, doc -> '$.results[0]' AS p
        FROM (
            SELECT *, CASE WHEN json_type(try_cast(line_text AS JSON)) = 'OBJECT'
                THEN try_cast(line_text AS JSON) END AS doc
            FROM profile_lines
        )
    )
),
applicants AS (
    SELECT *,
        CASE WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN NOT has_person THEN 'no_person'
            WHEN voter_id IS NULL THEN 'no_id'
            WHEN greatest(length(voter_id), length(voter_name), length(voter_gender),
                length(email), length(phone), length(address)) > 255 THEN 'too_long' END AS fault
    FROM (
        SELECT *, uuid AS voter_id, age AS voter_age, gender AS voter_gender,
            list_aggregate([first_name, last_name], 'string_agg', ' ') AS voter_name,
            list_aggregate(
                [list_aggregate([street_number::TEXT, street], 'string_agg', ' '), city, state, country],
                'string_agg', ', ') AS address
        FROM people
    )
),
seeded_candidates AS (
    SELECT uuid AS candidate_id, voter_name AS candidate_name, age AS candidate_age,
        gender AS candidate_gender, ['Republican', 'Democrat', 'Independent'][slot + 1] AS party,
        image_url
    FROM applicants
    WHERE kind = 'candidate' AND status_code = 200 AND slot BETWEEN 0 AND 2 AND uuid IS NOT NULL
        AND greatest(length(uuid), length(voter_name), length(gender)) <= 255
    QUALIFY attempt = min(attempt) OVER ()
        AND row_number() OVER (PARTITION BY attempt, uuid ORDER BY slot, seq) = 1
),
admitted_ballots AS (
    SELECT * FROM ballots ANTI JOIN votes USING (voter_id)
    WHERE greatest(length(voter_id), length(candidate_id), 0) <= 255
    QUALIFY voter_id IS NULL OR row_number() OVER (PARTITION BY voter_id ORDER BY seq) = 1
),
-- Each voter's first message, with the candidate that is drawn for them.
intake_votes AS (
    SELECT * FROM (
        SELECT msg_partition, msg_offset, date_trunc('second', msg_time) AS voting_time,
            voter_id, voter_name, voter_age, voter_gender, email, phone, address,
            ('0x' || md5('42:' || coalesce(voter_id, ''))[:8])::BIGINT
                % (SELECT count(*) FROM candidates) AS line
        FROM voter_events
        WHERE json_exists(doc, 'voter_id') AND coalesce(length(voter_id), 0) <= 255
        QUALIFY voter_id IS NULL OR row_number() OVER (PARTITION BY voter_id ORDER BY arrival) = 1
    )
    JOIN (SELECT *, row_number() OVER (ORDER BY candidate_id) - 1 AS line FROM candidates) USING (line)
),
contacts AS (
    SELECT voter_id, lower(trim(email, ' ')) AS contact FROM voters WHERE contains(email, '@')
    UNION ALL
    SELECT voter_id, regexp_replace(phone, '[^0-9]', '', 'g') FROM voters
    WHERE regexp_matches(phone, '[1-9]')
),
contact_links AS (
    SELECT DISTINCT a.voter_id AS one, b.voter_id AS other
    FROM contacts a JOIN contacts b USING (contact) WHERE a.voter_id <> b.voter_id
),
reachable (voter_id, reached) AS (
    SELECT one, one FROM contact_links
    UNION
    SELECT voter_id, other FROM reachable JOIN contact_links ON reached = one
),
clusters AS (
    SELECT voter_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
)
