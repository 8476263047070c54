-- uses: hub_signups
WITH standing AS (
    SELECT *, count(*) FILTER (NOT attended AND start_date < '2021-06-01') OVER (PARTITION BY hub, email)
               AS no_shows
    FROM hub_signups
    WHERE email IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED'
)
SELECT hub, email, first_name, no_shows, start_date, event_id,
       (SELECT max(title) FROM hub_events e WHERE e.id = event_id) AS title
FROM standing
WHERE start_date >= '2021-06-01' AND start_date < '2021-06-08'
QUALIFY row_number() OVER (PARTITION BY hub, email ORDER BY start_date, id) = 1
