-- uses: attendance_summary
SELECT hub, email, date_joined, total_signups, total_attendances, first_signup, first_attendance
FROM attendance_summary
