SELECT voter_id AS msg_key, voter_id, voter_name, voter_age, voter_gender, email, phone, address
FROM applicants ANTI JOIN voters USING (voter_id)
WHERE kind = 'voter' AND fault IS NULL
QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY seq) = 1
