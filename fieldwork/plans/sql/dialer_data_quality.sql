WITH per_call AS (
    SELECT count(*) AS copies, count(date_called) AS dates,
           greatest(
               count(DISTINCT voter_phone), count(DISTINCT voter_id), count(DISTINCT date_called),
               count(DISTINCT service_account), count(DISTINCT caller_login), count(DISTINCT dial_result)
           ) AS variants
    FROM call_results
    GROUP BY id
), per_question AS (
    SELECT count(DISTINCT answer) AS variants
    FROM script_results
    WHERE question IS NOT NULL
    GROUP BY call_result_id, question
)
SELECT 'repeated_call' AS check_name, count(*) AS checked, count(*) FILTER (copies > 1) AS failed
FROM per_call
UNION ALL SELECT 'conflicting_call', count(*), count(*) FILTER (variants > 1) FROM per_call
UNION ALL SELECT 'undated_call', count(*), count(*) FILTER (dates = 0) FROM per_call
UNION ALL
SELECT 'late_call_row', count(*), count(*) FILTER (timezone('UTC', loaded_at)::DATE - date_called > 1)
FROM call_results
UNION ALL
SELECT 'orphan_answer', count(*), count(*) FILTER (call_result_id NOT IN (SELECT id FROM call_results))
FROM script_results
UNION ALL SELECT 'blank_answer', count(*), count(*) FILTER (coalesce(answer, '') = '') FROM script_results
UNION ALL SELECT 'conflicting_answer', count(*), count(*) FILTER (variants > 1) FROM per_question
UNION ALL
SELECT 'anonymous_session', count(*), count(*) FILTER (coalesce(email, '') = '') FROM caller_sessions
UNION ALL
SELECT 'incomplete_session', count(*),
       count(*) FILTER (
           no_contact IS NULL OR remove_number_from_list IS NULL OR talked_to_correct_person IS NULL
       )
FROM caller_sessions
