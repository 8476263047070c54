-- uses: form_submissions
SELECT spreadsheet_id, date_trunc('hour', submitted_at) AS hour_start, count(*) AS submissions
FROM form_submissions
WHERE submitted_at IS NOT NULL
GROUP BY ALL
