-- uses: rating_pairs
WITH counted AS (
    SELECT initial_rating, final_rating, count(DISTINCT call_result_id) AS calls
    FROM rating_pairs
    WHERE final_rating IS NOT NULL
       OR call_result_id NOT IN (SELECT call_result_id FROM rating_pairs WHERE final_rating IS NOT NULL)
    GROUP BY ALL
)
SELECT *, calls / sum(calls) OVER (PARTITION BY initial_rating) AS share FROM counted
