-- uses: reported_calls
SELECT state, date_trunc('week', date_called)::DATE AS week_start,
       count(*) AS dials, count(DISTINCT lower(voter_id)) AS voters
FROM reported_calls
WHERE date_called IS NOT NULL AND voter_id <> ''
GROUP BY CUBE (state, week_start)
HAVING count(*) > 0
