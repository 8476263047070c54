-- uses: caller_shifts, hub_signups, form_submissions
WITH seen AS (
    SELECT * REPLACE (lower(email) AS email)
    FROM (
        SELECT email, session_date FROM caller_shifts
        UNION ALL BY NAME SELECT email, hub, id, attended, created_date AS active_at FROM hub_signups
        UNION ALL BY NAME SELECT email, true AS submitted, submitted_at AS active_at FROM form_submissions
        UNION ALL BY NAME SELECT email, hub AS listed_by FROM roster WHERE row_seq > 3 AND hub IN (SELECT hub_name FROM hubs)
        UNION ALL BY NAME SELECT email, true AS mastered FROM master_contacts WHERE row_seq > 2
    )
    WHERE email <> ''
), homes AS (
    SELECT email, first(hub ORDER BY n DESC, hub) AS home_hub
    FROM (SELECT email, hub, count(*) AS n FROM seen WHERE hub IS NOT NULL GROUP BY ALL)
    GROUP BY email
)
SELECT email, count(DISTINCT session_date) AS call_days, count(DISTINCT id) AS signups,
       count(DISTINCT id) FILTER (attended) AS attendances, count(submitted) AS submissions,
       count(DISTINCT listed_by) AS rosters, count(mastered) > 0 AS in_master, any_value(home_hub) AS home_hub,
       greatest(max(session_date), make_timestamp(epoch_us(max(active_at)))::DATE) AS last_active,
       rosters = 0 AND call_days + signups + submissions > 0 AS unplaced
FROM seen LEFT JOIN homes USING (email)
GROUP BY email
