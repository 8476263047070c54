-- uses: calls_deduplicated
WITH answered AS (
    SELECT call_result_id AS id,
           max(answer) FILTER (regexp_full_match(question, 'candidate_scale(_checkbox_value_[1-9])?'))
               AS scale_answer,
           max(answer) FILTER (question LIKE 'ballot_ready') AS ballot_ready,
           max(answer) FILTER (lower(question) LIKE 'if_yes_to_vt_3_friends_names') AS votetrip,
           max(answer) FILTER (regexp_matches(
               lower(answer), 'wrong|moved|talking|refused|deceased|disconnected|spanish'
           )) AS first_question
    FROM script_results
    GROUP BY call_result_id
)
SELECT * EXCLUDE (voter_phone),
       CASE WHEN regexp_full_match(trim(scale_answer, ' '), '[0-9]+')
             AND try_cast(scale_answer AS INTEGER) BETWEEN 1 AND 10
            THEN try_cast(scale_answer AS INTEGER) END AS rating
FROM calls_deduplicated LEFT JOIN answered USING (id)
