-- uses: source_rows
SELECT source_seq, row_seq,
       nullif(cells[first_name_pos + 1], '') AS first_name,
       nullif(cells[last_name_pos + 1], '') AS last_name,
       nullif(lower(cells[email_pos + 1]), '') AS email,
       nullif(right(regexp_replace(cells[phone_pos + 1], '[^0-9]', '', 'g'), 10), '') AS phone,
       nullif(cells[synced_pos + 1], '') AS synced_date
FROM source_rows
