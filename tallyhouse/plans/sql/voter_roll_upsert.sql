WITH latest AS (
    SELECT voter_id, voter_name, voter_age, voter_gender, email, phone, address
    FROM voter_events
    WHERE voter_id IS NOT NULL
        AND greatest(length(voter_id), length(voter_name), length(voter_gender),
            length(email), length(phone), length(address)) <= 255
    QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY arrival DESC) = 1
),
changed AS (SELECT * FROM latest EXCEPT SELECT * FROM voters)
SELECT *, if(voter_id IN (SELECT voter_id FROM voters), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM voters ANTI JOIN changed USING (voter_id)
