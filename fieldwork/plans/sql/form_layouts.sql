-- uses: sheet_headers
SELECT spreadsheet_id, max(pos) FILTER (header = 'email') AS email_pos,
       max(pos) FILTER (contains(header, 'name') AND contains(header, 'first')) AS first_name_pos
FROM sheet_headers
WHERE worksheet = 'Form Responses'
GROUP BY ALL
