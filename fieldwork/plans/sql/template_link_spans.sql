WITH runs AS (
    SELECT *, coalesce(url, '') IS DISTINCT FROM lag(coalesce(url, '')) OVER in_order AS opens
    FROM template_runs
    WHERE run_text <> ''
    WINDOW in_order AS (PARTITION BY spreadsheet_id, paragraph ORDER BY pos)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY spreadsheet_id, paragraph ORDER BY pos) AS span
    FROM runs
)
SELECT spreadsheet_id, paragraph, span::INTEGER AS span_no, nullif(url, '') AS url,
       string_agg(run_text, '' ORDER BY pos) AS span_text
FROM numbered
GROUP BY ALL
