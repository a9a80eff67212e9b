SELECT voter_id, voter_name, voter_age, voter_gender, email, phone, address, position AS line_id
FROM applicants
WHERE kind = 'line' AND fault IS NULL
QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY position) = 1
