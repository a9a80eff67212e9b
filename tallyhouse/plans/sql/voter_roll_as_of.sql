SELECT voter_id, voter_name, voter_age, voter_gender, email, phone, address
FROM voter_events
WHERE voter_id IS NOT NULL AND msg_time <= TIMESTAMP '2024-03-09 12:00:00'
QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY arrival DESC) = 1
