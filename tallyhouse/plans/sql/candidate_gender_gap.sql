SELECT *,
    female_votes / nullif(sum(female_votes) OVER (), 0) AS female_share,
    male_votes / nullif(sum(male_votes) OVER (), 0) AS male_share,
    female_share - male_share AS gender_gap
FROM (
    SELECT candidate_id, candidate_name, party,
        count(*) FILTER (counted_as = 'female') AS female_votes,
        count(*) FILTER (counted_as = 'male') AS male_votes,
        count(*) FILTER (counted_as = 'other') AS other_votes
    FROM candidates
    LEFT JOIN (
        SELECT candidate_id, coalesce(gender, 'other') AS counted_as
        FROM votes LEFT JOIN roll USING (voter_id)
    ) USING (candidate_id)
    GROUP BY ALL
)
