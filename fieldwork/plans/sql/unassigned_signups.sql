-- uses: hub_signups
SELECT id, count(*) AS versions,
       CASE WHEN count(event_id) = 0 THEN 'no_event_id'
            WHEN count(*) FILTER (event_id IN (SELECT id FROM hub_events)) = 0 THEN 'unknown_event'
            WHEN count(*) FILTER (
                event_id IN (SELECT id FROM hub_events WHERE creator__email_address <> '')
            ) = 0 THEN 'no_creator'
            ELSE 'creator_not_a_hub' END AS reason
FROM participations ANTI JOIN hub_signups USING (id)
GROUP BY id
