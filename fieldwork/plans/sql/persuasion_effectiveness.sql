-- uses: rating_pairs
SELECT initial_rating,
       count(DISTINCT call_result_id) AS total_ids,
       count(DISTINCT call_result_id) FILTER (has_final) / total_ids AS second_id_rate,
       avg(final_rating) - initial_rating AS avg_id_shift
FROM rating_pairs
GROUP BY initial_rating
ORDER BY initial_rating
