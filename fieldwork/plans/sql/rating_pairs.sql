-- Every persuadable initial answer with every final answer of the same call.
WITH numbered AS (
    SELECT call_result_id, lower(question) AS question,
           CASE WHEN regexp_full_match(trim(answer, ' '), '[0-9]{1,9}')
                THEN try_cast(answer AS INTEGER) END AS number
    FROM script_results
)
SELECT opening.call_result_id, opening.number AS initial_rating, closing.number AS final_rating,
       closing.question IS NOT NULL AS has_final
FROM numbered opening
LEFT JOIN (FROM numbered WHERE question LIKE 'final_rating') closing USING (call_result_id)
WHERE opening.question LIKE 'candidate_scale' AND opening.number BETWEEN 2 AND 5
