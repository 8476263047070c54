-- uses: sheet_headers
WITH roles AS (
    SELECT *,
           CASE WHEN contains(header, 'email') THEN 'email'
                WHEN contains(header, 'name') AND contains(header, 'first') THEN 'first'
                WHEN contains(header, 'name') AND contains(header, 'last') THEN 'last'
                WHEN contains(header, 'phone') THEN 'phone'
                WHEN contains(header, 'synced date') THEN 'synced' END AS role
    FROM sheet_headers
)
SELECT spreadsheet_id, worksheet,
       max(pos) FILTER (role = 'email') AS email_pos,
       max(pos) FILTER (role = 'first') AS first_name_pos,
       max(pos) FILTER (role = 'last') AS last_name_pos,
       max(pos) FILTER (role = 'phone') AS phone_pos,
       max(pos) FILTER (role = 'synced') AS synced_pos
FROM (SELECT DISTINCT spreadsheet_id, worksheet FROM sheet_rows)
LEFT JOIN roles USING (spreadsheet_id, worksheet)
GROUP BY ALL
