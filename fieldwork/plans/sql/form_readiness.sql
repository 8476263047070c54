-- uses: form_layouts, form_submissions, template_html
SELECT spreadsheet_id, email_pos IS NOT NULL AS has_email_column,
       first_name_pos IS NOT NULL AS has_name_column, html IS NOT NULL AS has_template,
       coalesce(contains(html, '{{firstname}}'), false) AS has_merge_field,
       count(row_seq) AS submissions, count(row_seq) FILTER (html IS NULL OR email IS NULL) AS unwelcomed
FROM (SELECT DISTINCT spreadsheet_id FROM sheet_rows WHERE worksheet = 'Form Responses')
LEFT JOIN form_layouts USING (spreadsheet_id)
LEFT JOIN template_html USING (spreadsheet_id)
LEFT JOIN form_submissions USING (spreadsheet_id)
GROUP BY ALL
