WITH given AS (
    SELECT DISTINCT call_result_id, trim(lower(question), ' ') AS question, trim(lower(answer), ' ') AS answer
    FROM script_results
    WHERE trim(question, ' ') <> '' AND trim(answer, ' ') <> ''
), asked AS (
    SELECT question, count(DISTINCT call_result_id) AS asked FROM given GROUP BY ALL
)
SELECT question,
       (row_number() OVER (PARTITION BY question ORDER BY calls DESC, answer))::INTEGER AS place,
       answer, calls, calls / asked.asked AS share
FROM (SELECT question, answer, count(*) AS calls FROM given GROUP BY ALL) JOIN asked USING (question)
QUALIFY place <= 10
