-- uses: contact_field_updates, contact_actions, source_contacts
SELECT m.row_seq, first_name, last_name,
       coalesce(emails.new_value, email) AS email, coalesce(phones.new_value, phone) AS phone
FROM master_contacts m
LEFT JOIN contact_field_updates emails ON emails.master_row = m.row_seq AND emails.field = 'email'
LEFT JOIN contact_field_updates phones ON phones.master_row = m.row_seq AND phones.field = 'phone'
WHERE m.row_seq > 2
UNION ALL
SELECT greatest(2, (SELECT max(row_seq) FROM master_contacts))
           + row_number() OVER (ORDER BY source_seq, row_seq),
       first_name, last_name, c.email, c.phone
FROM source_contacts c JOIN contact_actions USING (source_seq, row_seq)
WHERE action = 'insert'
