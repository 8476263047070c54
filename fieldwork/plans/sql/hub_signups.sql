SELECT hub_name AS hub, p.id, timezone('UTC', p.created_date) AS created_date, user_id,
       user__given_name AS first_name, user__family_name AS last_name,
       nullif(user__email_address, '') AS email, user__phone_number AS phone,
       status, timeslot_id, event_id, attended, timezone('UTC', p.start_date) AS start_date
FROM participations p
JOIN hub_events e ON e.id = p.event_id
JOIN hubs ON lower(hub_email) = lower(creator__email_address) AND hub_email <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY hub_name, p.id
    ORDER BY p.created_date DESC, attended DESC, p.start_date DESC, event_id DESC, timeslot_id DESC,
             user_id DESC, status DESC, user__email_address DESC, user__given_name DESC,
             user__family_name DESC, user__phone_number DESC
)
