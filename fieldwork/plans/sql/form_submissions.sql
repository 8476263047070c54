-- uses: form_layouts
SELECT spreadsheet_id, row_seq, timezone('UTC', added_at) AS submitted_at,
       nullif(cells[first_name_pos + 1], '') AS first_name, nullif(cells[email_pos + 1], '') AS email
FROM sheet_rows LEFT JOIN form_layouts USING (spreadsheet_id)
WHERE worksheet = 'Form Responses' AND row_seq > 1
