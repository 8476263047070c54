-- uses: membership_status, hub_signups
SELECT hub_name AS hub, count(email) AS members,
       count(*) FILTER (status = 'HOT LEAD') AS hot_leads,
       count(*) FILTER (status = 'Prospective/New Member') AS prospective,
       count(*) FILTER (status = 'Active Member') AS active,
       count(*) FILTER (status = 'Inactive Member') AS inactive,
       count(*) FILTER (status = 'Never got involved') AS never_involved,
       count(*) FILTER (status = 'error') AS unclassified,
       count(*) FILTER (hubs_joined > 1) AS shared_members,
       (SELECT count(*) FROM hub_signups s WHERE s.hub = hub_name) AS signups,
       (SELECT avg(attended::INTEGER) FROM hub_signups s WHERE s.hub = hub_name) AS show_rate
FROM hubs
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY email) AS hubs_joined FROM membership_status) m
       ON m.hub = hub_name
GROUP BY hub_name
