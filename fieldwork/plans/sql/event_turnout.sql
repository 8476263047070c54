-- uses: hub_signups
WITH first_visits AS (
    SELECT hub, id, start_date < max(start_date) OVER (PARTITION BY hub, email) AS returned
    FROM hub_signups
    WHERE attended AND email IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hub, email ORDER BY start_date, id) = 1
)
SELECT hub, event_id, (SELECT max(title) FROM hub_events e WHERE e.id = event_id) AS title,
       count(DISTINCT timeslot_id) AS timeslots, count(*) AS signups,
       count(*) FILTER (status = 'CANCELLED') AS cancelled, count(*) FILTER (attended) AS attendances,
       avg(attended::INTEGER) AS show_rate, count(returned) AS first_timers,
       count(*) FILTER (returned) AS came_back
FROM hub_signups LEFT JOIN first_visits USING (hub, id)
GROUP BY hub, event_id
