-- uses: attendance_summary
SELECT hub, email, ln(1 + total_signups) AS volume, total_attendances / total_signups AS turnout,
       DATE '2021-06-01' - date_joined::DATE AS tenure, days_since_last_signup AS recency
FROM attendance_summary
WHERE email IS NOT NULL AND tenure IS NOT NULL AND recency IS NOT NULL
