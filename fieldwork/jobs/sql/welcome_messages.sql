-- uses: form_submissions, template_html
SELECT spreadsheet_id, row_seq, email AS recipient, 'Welcome' AS subject,
       if(
           field_at = 0,
           html,
           concat(left(html, field_at - 1), safe_name, substr(html, field_at + length('{{firstname}}')))
       ) AS html_body
FROM (
    SELECT *,
           first_name.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
               AS safe_name
    FROM form_submissions
    WHERE email IS NOT NULL
)
JOIN (SELECT *, instr(html, '{{firstname}}') AS field_at FROM template_html) USING (spreadsheet_id)
