-- uses: membership_history
SELECT now.valid_from AS moved_on, was.status AS from_status, now.status AS to_status, count(*) AS members
FROM membership_history now
LEFT JOIN membership_history was
       ON was.hub = now.hub AND was.email = now.email AND was.valid_to = now.valid_from
GROUP BY ALL
