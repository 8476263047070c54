-- uses: roster_sync
WITH compared AS (
    SELECT hub, now.row_seq, now.email, was.row_seq IS NULL AS is_new,
           nullif(was.status, '') AS old_status, now.status AS new_status,
           coalesce(was.status, '') <> coalesce(now.status, '') AS status_differs,
           status_differs::INTEGER
               + (coalesce(was.total_signups, '') <> coalesce(now.total_signups, ''))::INTEGER
               + (coalesce(was.total_attendances, '') <> coalesce(now.total_attendances, ''))::INTEGER
               + (coalesce(was.first_signup, '') <> coalesce(now.first_signup, ''))::INTEGER
               + (coalesce(was.first_attendance, '') <> coalesce(now.first_attendance, ''))::INTEGER
               AS differing
    FROM roster_sync now LEFT JOIN roster was USING (hub, row_seq)
)
SELECT hub, row_seq, email,
       CASE WHEN is_new THEN 'appended' WHEN status_differs THEN 'status_changed'
            ELSE 'metrics_changed' END AS change_kind,
       old_status, new_status, if(is_new, NULL, differing) AS changed_cells
FROM compared
WHERE is_new OR differing > 0
