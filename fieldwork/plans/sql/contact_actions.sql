-- uses: source_contacts, normalized_master
WITH matched AS (
    SELECT source_seq, row_seq, email, phone,
           (SELECT min(m.row_seq) FROM normalized_master m WHERE m.email = c.email) AS email_row,
           (SELECT min(m.row_seq) FROM normalized_master m WHERE m.phone = c.phone) AS phone_row
    FROM source_contacts c
    WHERE synced_date IS NULL
)
SELECT * EXCLUDE (is_known),
       CASE WHEN email_row IS NOT NULL AND phone_row IS NULL AND phone IS NOT NULL THEN 'update_phone'
            WHEN phone_row IS NOT NULL AND email_row IS NULL AND email IS NOT NULL THEN 'update_email'
            WHEN is_known THEN 'noop'
            WHEN count(email) OVER (PARTITION BY is_known, email ORDER BY source_seq, row_seq) > 1
              OR count(phone) OVER (PARTITION BY is_known, phone ORDER BY source_seq, row_seq) > 1
                THEN 'duplicate'
            ELSE 'insert' END AS action
FROM (SELECT *, coalesce(email_row, phone_row) IS NOT NULL AS is_known FROM matched)
