-- uses: source_validation, sheet_column_roles
-- The data rows of every valid worksheet, with its roles and the width of its widest row.
SELECT *
FROM (SELECT *, max(len(cells)) OVER (PARTITION BY spreadsheet_id, worksheet) AS width FROM sheet_rows)
JOIN sheet_column_roles USING (spreadsheet_id, worksheet)
JOIN (
    SELECT spreadsheet_id, worksheet, min(source_seq) AS source_seq
    FROM source_validation
    WHERE is_valid
    GROUP BY ALL
) USING (spreadsheet_id, worksheet)
WHERE row_seq > 1
