SELECT * FROM seeded_candidates
