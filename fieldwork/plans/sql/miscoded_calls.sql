-- uses: call_facts
SELECT id, date_called, caller_login, dial_result, first_question,
       CASE WHEN contains(lower(first_question), 'talking to correct person')
                THEN 'Talked to Correct Person'
            WHEN regexp_matches(lower(first_question), 'wrong|moved|refused|deceased|disconnected')
                THEN 'Remove Number From List'
            ELSE 'No Contact' END AS expected_result
FROM call_facts
WHERE lower(dial_result) IS DISTINCT FROM lower(expected_result)
