-- uses: hub_signups
SELECT hub, id, attended FROM hub_signups WHERE start_date >= '2021-03-01'
