-- uses: attendance_summary, membership_status, new_members
WITH refreshed AS (
    SELECT hub, row_seq, r.first_name, r.last_name, email, r.phone, r.date_joined,
           s.total_signups::VARCHAR, s.total_attendances::VARCHAR, s.first_signup::VARCHAR,
           s.first_attendance::VARCHAR, s.days_since_last_signup::VARCHAR,
           s.days_since_last_attendance::VARCHAR, m.status
    FROM roster r JOIN attendance_summary s USING (hub, email) JOIN membership_status m USING (hub, email)
    WHERE row_seq > 3
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY hub, email)
)
SELECT * FROM roster ANTI JOIN refreshed USING (hub, row_seq) WHERE row_seq > 3
UNION ALL FROM refreshed
UNION ALL
SELECT hub,
       greatest(3, (SELECT max(row_seq) FROM roster r WHERE r.hub = n.hub))
           + row_number() OVER (PARTITION BY hub ORDER BY date_joined NULLS LAST, email),
       first_name, last_name, email, phone, strftime(date_joined, '%Y-%m-%d %H:%M:%S'),
       total_signups::VARCHAR, total_attendances::VARCHAR, first_signup::VARCHAR,
       first_attendance::VARCHAR, days_since_last_signup::VARCHAR,
       days_since_last_attendance::VARCHAR, status
FROM new_members n
