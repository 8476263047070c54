-- uses: call_facts
-- Each fact is a maximum, so it last changed in the first load that brought its final value.
WITH call_arrivals AS (
    SELECT id, min(loaded_at) AS first_seen,
           greatest(
               min(loaded_at),
               min(loaded_at) FILTER (sent.voter_id = facts.voter_id),
               min(loaded_at) FILTER (sent.date_called = facts.date_called),
               min(loaded_at) FILTER (sent.service_account = facts.service_account),
               min(loaded_at) FILTER (sent.caller_login = facts.caller_login),
               min(loaded_at) FILTER (sent.dial_result = facts.dial_result)
           ) AS call_settled
    FROM call_facts facts JOIN call_results sent USING (id)
    GROUP BY id
), answer_arrivals AS (
    SELECT id,
           greatest(
               min(loaded_at) FILTER (
                   answer = scale_answer
                   AND regexp_full_match(question, 'candidate_scale(_checkbox_value_[1-9])?')
               ),
               min(loaded_at) FILTER (answer = ballot_ready AND question LIKE 'ballot_ready'),
               min(loaded_at) FILTER (
                   answer = votetrip AND lower(question) LIKE 'if_yes_to_vt_3_friends_names'
               ),
               min(loaded_at) FILTER (answer = first_question)
           ) AS answers_settled
    FROM call_facts JOIN script_results ON call_result_id = id
    GROUP BY id
), days AS (
    SELECT id, timezone('UTC', first_seen)::DATE AS first_day,
           timezone('UTC', greatest(call_settled, answers_settled))::DATE AS changed_day
    FROM call_arrivals LEFT JOIN answer_arrivals USING (id)
)
SELECT call_facts.*,
       CASE WHEN first_day < '2020-10-10' THEN 1 WHEN first_day < '2020-10-20' THEN 2 ELSE 3 END
           AS first_load,
       CASE WHEN changed_day < '2020-10-10' THEN 1 WHEN changed_day < '2020-10-20' THEN 2 ELSE 3 END
           AS changed_load
FROM call_facts JOIN days USING (id)
