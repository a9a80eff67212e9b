SELECT candidate_id, voter_id, voting_time, vote, NULL::BIGINT AS ballot_seq FROM votes
UNION ALL
SELECT candidate_id, voter_id, voting_time, vote, seq FROM admitted_ballots
