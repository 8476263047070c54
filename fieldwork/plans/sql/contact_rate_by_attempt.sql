-- uses: call_outcomes
WITH attempts AS (
    SELECT reached, row_number() OVER voter AS attempt_no,
           date_called - lag(date_called) OVER voter AS pause,
           sum(reached::INTEGER) OVER voter - reached::INTEGER AS reached_before
    FROM call_outcomes
    WHERE date_called IS NOT NULL AND voter_id <> ''
    WINDOW voter AS (PARTITION BY lower(voter_id) ORDER BY date_called, id)
)
SELECT attempt_no, count(*) AS dials, count(*) FILTER (reached) AS conversations,
       avg(reached::INTEGER) AS contact_rate, avg(pause) AS avg_days_since_previous
FROM attempts
WHERE reached_before = 0
GROUP BY ALL
