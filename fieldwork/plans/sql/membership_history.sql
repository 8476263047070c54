-- uses: hub_signups
WITH moments AS (
    SELECT unnest(generate_series(DATE '2020-07-01', DATE '2021-06-01', INTERVAL 1 MONTH))::DATE AS moment
), statuses AS (
    SELECT hub, email, moment,
           CASE WHEN min(created_date) >= moment - 7 THEN 'HOT LEAD'
                WHEN min(created_date) >= moment - 60 THEN 'Prospective/New Member'
                WHEN count(*) <= 2 THEN 'Never got involved'
                WHEN moment - max(start_date)::DATE < 60 THEN 'Active Member'
                WHEN count(start_date) > 0 THEN 'Inactive Member'
                ELSE 'error' END AS stage
    FROM hub_signups JOIN moments ON created_date < moment
    WHERE email IS NOT NULL
    GROUP BY hub, email, moment
), changes AS (
    FROM statuses
    QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY hub, email ORDER BY moment)
)
SELECT hub, email, moment AS valid_from,
       lead(moment) OVER (PARTITION BY hub, email ORDER BY moment) AS valid_to, stage AS status
FROM changes
