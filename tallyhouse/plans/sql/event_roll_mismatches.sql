SELECT voter_id, field, count(*) AS messages, roll_value,
    last(event_value ORDER BY arrival) AS event_value
FROM (
    SELECT voter_id, arrival,
        unnest(['voter_name', 'voter_age', 'voter_gender', 'email', 'phone', 'address']) AS field,
        unnest([v.voter_name, v.voter_age::TEXT, v.voter_gender, v.email, v.phone, v.address])
            AS roll_value,
        unnest([e.voter_name, e.voter_age::TEXT, e.voter_gender, e.email, e.phone, e.address])
            AS event_value
    FROM vote_events e JOIN voters v USING (voter_id)
)
WHERE roll_value IS DISTINCT FROM event_value
GROUP BY voter_id, field, roll_value
