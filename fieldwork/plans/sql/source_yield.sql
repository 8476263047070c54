-- uses: source_validation, source_contacts, contact_actions
SELECT source_seq, is_valid, count(row_seq) AS data_rows, count(synced_date) AS already_synced,
       count(*) FILTER (action = 'insert') AS inserts,
       count(*) FILTER (action = 'duplicate') AS duplicates,
       count(*) FILTER (action = 'update_phone') AS phone_updates,
       count(*) FILTER (action = 'update_email') AS email_updates,
       count(*) FILTER (action = 'noop') AS noops
FROM source_validation
LEFT JOIN source_contacts USING (source_seq)
LEFT JOIN contact_actions USING (source_seq, row_seq)
GROUP BY ALL
