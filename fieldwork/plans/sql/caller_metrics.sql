-- uses: caller_shifts
SELECT session_date, service_account, count(DISTINCT email) AS total_callers,
       avg(minutes_in_ready) AS avg_minutes_in_ready, avg(total_dials) AS avg_dials_per_caller
FROM caller_shifts
GROUP BY ALL
