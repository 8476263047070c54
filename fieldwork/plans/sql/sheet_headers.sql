SELECT spreadsheet_id, worksheet, lower(unnest(cells)) AS header,
       (generate_subscripts(cells, 1) - 1)::INTEGER AS pos
FROM sheet_rows
WHERE row_seq = 1
