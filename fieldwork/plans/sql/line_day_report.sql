-- uses: call_metrics, caller_metrics, caller_shifts
WITH stacked AS (
    SELECT date_called AS session_date, service_account, dials, positive_ids,
           talking_to_correct_person_total AS conversations
    FROM call_metrics
    UNION ALL BY NAME FROM caller_metrics
    UNION ALL BY NAME SELECT session_date, service_account, total_dials FROM caller_shifts
), summed AS (
    SELECT session_date AS report_date, service_account,
           coalesce(sum(dials), 0)::BIGINT AS dials,
           coalesce(sum(conversations), 0)::BIGINT AS conversations,
           coalesce(sum(positive_ids), 0)::BIGINT AS positive_ids,
           coalesce(max(total_callers), 0) AS total_callers,
           max(avg_minutes_in_ready) AS avg_minutes_in_ready,
           max(avg_dials_per_caller) AS avg_dials_per_caller,
           coalesce(sum(total_dials), 0)::BIGINT AS session_dials
    FROM stacked
    GROUP BY ALL
)
SELECT *, session_dials - dials AS dial_gap,
       conversations / nullif(total_callers, 0) AS conversations_per_caller
FROM summed
