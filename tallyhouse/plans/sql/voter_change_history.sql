SELECT voter_id, voter_name, voter_age, voter_gender, email, phone, address,
    (row_number() OVER versions)::INTEGER AS version,
    msg_time AS valid_from, lead(msg_time) OVER versions AS valid_to
FROM (
    SELECT *, json_array(voter_name, voter_age, voter_gender, email, phone, address)::TEXT AS details
    FROM voter_events
    WHERE voter_id IS NOT NULL
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY voter_id ORDER BY arrival)
)
WINDOW versions AS (PARTITION BY voter_id ORDER BY arrival)
