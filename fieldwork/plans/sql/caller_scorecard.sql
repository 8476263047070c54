-- uses: call_outcomes
SELECT caller_login, count(*) AS dials, count(DISTINCT voter_id) AS voters,
       count(DISTINCT date_called) AS days_active, count(*) FILTER (reached) AS conversations,
       count(*) FILTER (rating >= 6) AS positive_ids, sum(bank_rate) AS expected_conversations
FROM (
    SELECT *, avg(reached::INTEGER) OVER (PARTITION BY date_called, service_account) AS bank_rate
    FROM call_outcomes
)
GROUP BY ALL
