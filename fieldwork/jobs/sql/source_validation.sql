-- uses: sheet_column_roles
WITH checked AS (
    SELECT source_seq, listed.spreadsheet_id, listed.worksheet,
           CASE WHEN NOT EXISTS (FROM sheet_rows r WHERE r.spreadsheet_id = listed.spreadsheet_id)
                    THEN 'Issue opening spreadsheet.'
                WHEN roles.worksheet IS NULL THEN 'Issue accessing worksheet.'
                ELSE concat_ws(
                    ' ',
                    CASE WHEN email_pos IS NULL AND phone_pos IS NULL
                         THEN 'No email or phone column, or columns are mislabeled.' END,
                    CASE WHEN first_name_pos IS NULL AND last_name_pos IS NULL
                         THEN 'No first name nor last name columns, or columns are mislabeled.' END
                ) END AS error
    FROM source_registry listed LEFT JOIN sheet_column_roles roles USING (spreadsheet_id, worksheet)
)
SELECT * EXCLUDE (error), error = '' AS is_valid, if(is_valid, 'Last Synced 06/01/2021', error) AS status
FROM checked
