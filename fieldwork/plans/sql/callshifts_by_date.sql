-- uses: caller_shifts
SELECT session_date, count(*) AS shifts FROM caller_shifts GROUP BY ALL
