-- uses: attendance_summary
SELECT hub, email,
       CASE WHEN date_joined IS NULL THEN 'error'
            WHEN date_joined >= DATE '2021-06-01' - 7 THEN 'HOT LEAD'
            WHEN date_joined >= DATE '2021-06-01' - 60 THEN 'Prospective/New Member'
            WHEN total_signups <= 2 THEN 'Never got involved'
            WHEN days_since_last_signup < 60 THEN 'Active Member'
            WHEN days_since_last_signup >= 60 THEN 'Inactive Member'
            ELSE 'error' END AS status
FROM attendance_summary
WHERE email IS NOT NULL
