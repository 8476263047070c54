WITH weeks AS (
    SELECT DISTINCT email, date_trunc('week', session_date)::DATE AS monday
    FROM caller_sessions
    WHERE session_date IS NOT NULL AND email <> ''
), counted AS (
    SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS callers
    FROM (SELECT *, min(monday) OVER (PARTITION BY email) AS cohort_week FROM weeks)
    GROUP BY ALL
)
SELECT later.*, founding.callers AS cohort_size, later.callers / founding.callers AS retention
FROM counted later JOIN counted founding USING (cohort_week)
WHERE founding.weeks_later = 0
