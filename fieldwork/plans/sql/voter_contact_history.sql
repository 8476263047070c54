-- uses: call_outcomes
SELECT lower(voter_id) AS voter_id, count(*) AS attempts, count(*) FILTER (reached) AS conversations,
       min(date_called) AS first_called, max(date_called) AS last_called,
       first(rating ORDER BY call_no) FILTER (rating IS NOT NULL) AS first_rating,
       last(rating ORDER BY call_no) FILTER (rating IS NOT NULL) AS last_rating,
       last(first_question ORDER BY call_no) FILTER (first_question IS NOT NULL) AS last_disposition
FROM (SELECT *, row_number() OVER (ORDER BY date_called NULLS FIRST, id) AS call_no FROM call_outcomes)
WHERE voter_id <> ''
GROUP BY 1
