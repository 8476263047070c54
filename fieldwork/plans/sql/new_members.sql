-- uses: attendance_summary
SELECT s.*, 'HOT LEAD' AS status,
       (
           SELECT min(row_seq) FROM roster r
           WHERE r.hub = s.hub AND row_seq > 3
             AND nullif(trim(lower(r.email), ' '), '') = trim(lower(s.email), ' ')
       ) AS near_row_seq
FROM attendance_summary s ANTI JOIN (FROM roster WHERE row_seq > 3) USING (hub, email)
WHERE s.email IS NOT NULL
