-- uses: call_facts, calls_deduplicated
WITH dialled AS (
    SELECT right(regexp_replace(voter_phone, '[^0-9]', '', 'g'), 10) AS phone, call_facts.date_called,
           ['deceased', 'refused', 'wrong', 'moved', 'disconnected'] AS reasons,
           nullif(list_position([contains(lower(first_question), r) FOR r IN reasons], true), 0) AS priority
    FROM call_facts JOIN calls_deduplicated USING (id)
), flagged AS (
    SELECT phone, arg_min(reasons[priority], priority) AS reason, count(*) AS flagged_calls,
           min(date_called) AS first_flagged
    FROM dialled
    WHERE phone <> '' AND priority IS NOT NULL
    GROUP BY ALL
)
SELECT flagged.*, count(*) FILTER (date_called > first_flagged) AS dials_after
FROM flagged JOIN dialled USING (phone)
GROUP BY ALL
