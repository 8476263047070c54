-- uses: caller_shifts
SELECT session_date, avg(minutes_in_ready) AS avg_minutes_in_ready FROM caller_shifts GROUP BY ALL
