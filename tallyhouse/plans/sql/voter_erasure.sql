SELECT * REPLACE (
    if(erased, NULL, voter_name) AS voter_name, if(erased, NULL, voter_age) AS voter_age,
    if(erased, NULL, email) AS email, if(erased, NULL, phone) AS phone,
    if(erased, NULL, address) AS address)
FROM (
    SELECT source, msg_partition, msg_offset, msg_key,
        coalesce(voter_id IN (SELECT voter_id FROM voters WHERE voter_age < 18)
            OR msg_key IN (SELECT voter_id FROM voters WHERE voter_age < 18), false) AS erased,
        voter_id, voter_name, voter_age, voter_gender, email, phone, address
    FROM (
        SELECT 'voters' AS source, * FROM voters
        UNION ALL BY NAME SELECT * FROM decoded WHERE source IN ('voter_messages', 'vote_messages')
    )
)
