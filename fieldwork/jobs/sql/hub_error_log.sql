-- uses: hub_signups, last_successful_syncs
SELECT DATE '2021-06-01' AS log_date, 'roster_sync' AS script, hub_name AS hub,
       left(concat('No events associated with hub email ', hub_email), 999) AS error,
       'NA' AS traceback, 'NA' AS other_messages
FROM hubs
WHERE hub_name NOT IN (SELECT hub FROM hub_signups)
UNION ALL
SELECT DATE '2021-06-01', 'subscriber_sync', hub_name, 'No successful sync', 'NA',
       'if first time run for hub, hub_name will not be in control table'
FROM hubs
WHERE hub_name NOT IN (SELECT hub FROM last_successful_syncs WHERE last_sync IS NOT NULL)
