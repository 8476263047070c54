-- uses: hub_signups
WITH members AS (
    SELECT hub, email, date_trunc('month', min(created_date))::DATE AS cohort_month
    FROM hub_signups
    WHERE email IS NOT NULL
    GROUP BY hub, email
), cohorts AS (
    SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL
), visits AS (
    SELECT DISTINCT hub, email, cohort_month,
           date_diff('month', cohort_month, start_date::DATE)::INTEGER AS months_later
    FROM members JOIN hub_signups USING (hub, email)
    WHERE attended AND start_date >= cohort_month
)
SELECT cohort_month, months_later, count(*) AS attending, cohort_size, count(*) / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
