-- uses: template_link_spans
WITH escaped AS (
    SELECT spreadsheet_id, paragraph, span_no,
           COLUMNS(['url', 'span_text'])
               .replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
    FROM template_link_spans
), paragraphs AS (
    SELECT spreadsheet_id, paragraph,
           string_agg(
               coalesce('<a href="' || url || '">' || span_text || '</a>', span_text), '' ORDER BY span_no
           ) AS content
    FROM (SELECT DISTINCT spreadsheet_id, paragraph FROM template_runs)
    LEFT JOIN escaped USING (spreadsheet_id, paragraph)
    GROUP BY ALL
)
SELECT spreadsheet_id, string_agg(concat('<p>', content, '</p>'), '' ORDER BY paragraph) AS html
FROM paragraphs
GROUP BY ALL
