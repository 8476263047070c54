-- uses: attendance_summary, new_members, screened_contacts, subscriber_sync, last_successful_syncs, hub_error_log
WITH happenings (hub, what) AS (
    SELECT hub, 'old row' FROM screened_contacts
    UNION ALL SELECT hub, 'member' FROM attendance_summary WHERE email IS NOT NULL
    UNION ALL SELECT hub, 'appended' FROM new_members
    UNION ALL SELECT hub, 'sent' FROM subscriber_sync
    UNION ALL SELECT hub, 'sent' FROM new_members LEFT JOIN last_successful_syncs USING (hub)
              WHERE date_trunc('second', date_joined) > coalesce(last_sync, '-infinity')
    UNION ALL SELECT hub, 'rejected' FROM screened_contacts WHERE error IS NOT NULL
    UNION ALL SELECT hub, 'rejected' FROM new_members WHERE date_joined IS NULL
    UNION ALL SELECT hub, 'hub error' FROM hub_error_log
)
SELECT hub_name AS hub,
       count(*) FILTER (what IN ('old row', 'appended')) AS roster_rows,
       count(*) FILTER (what = 'member') - count(*) FILTER (what = 'appended') AS refreshed,
       count(*) FILTER (what = 'appended') AS appended,
       count(*) FILTER (what = 'sent') AS sent,
       count(*) FILTER (what = 'rejected') AS rejected,
       count(*) FILTER (what = 'hub error') AS hub_errors,
       greatest(max(marks.last_sync), TIMESTAMP '2021-06-01') AS last_sync
FROM hubs
LEFT JOIN happenings ON happenings.hub = hub_name
LEFT JOIN last_successful_syncs marks ON marks.hub = hub_name
GROUP BY hub_name
