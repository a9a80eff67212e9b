SELECT voter_id, voter_name, email, phone, country, state
FROM roll ANTI JOIN ballots USING (voter_id)
WHERE NOT has_voted
