-- uses: call_facts
SELECT *, coalesce(contains(lower(first_question), 'talking to correct person'), false) AS reached
FROM call_facts
