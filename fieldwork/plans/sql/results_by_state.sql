-- uses: call_metrics
SELECT state, sum(talking_to_correct_person_total)::BIGINT AS talking_to_correct_person_total
FROM call_metrics
GROUP BY ALL
