-- uses: hub_signups
SELECT hub, email, max(created_date) < '2021-04-02' AS lapsed
FROM hub_signups
WHERE email IS NOT NULL AND created_date < '2021-06-01'
GROUP BY ALL
HAVING min(created_date) < '2021-04-02'
