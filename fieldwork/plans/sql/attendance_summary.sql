-- uses: hub_signups
SELECT hub, email, max(COLUMNS(['first_name', 'last_name', 'phone'])),
       min(created_date) AS date_joined,
       count(*) AS total_signups,
       count(*) FILTER (attended) AS total_attendances,
       min(start_day) AS first_signup,
       min(start_day) FILTER (attended) AS first_attendance,
       min(days_ago) AS days_since_last_signup,
       min(days_ago) FILTER (attended) AS days_since_last_attendance
FROM (
    SELECT *, start_date::DATE AS start_day, (DATE '2021-06-01' - start_day)::INTEGER AS days_ago
    FROM hub_signups
)
GROUP BY hub, email
