-- uses: form_submissions
SELECT * FROM form_submissions QUALIFY row_seq = max(row_seq) OVER (PARTITION BY spreadsheet_id)
