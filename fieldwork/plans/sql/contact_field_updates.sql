-- uses: contact_actions
WITH writes AS (
    SELECT email_row AS master_row, 'phone' AS field, phone AS new_value, source_seq, row_seq
    FROM contact_actions WHERE action = 'update_phone'
    UNION ALL
    SELECT phone_row, 'email', email, source_seq, row_seq
    FROM contact_actions WHERE action = 'update_email'
)
SELECT master_row, field, if(field = 'phone', phone, email) AS old_value, new_value,
       source_seq, writes.row_seq,
       count(*) OVER cell AS updates, count(DISTINCT new_value) OVER cell AS distinct_values
FROM writes JOIN master_contacts ON master_contacts.row_seq = master_row
WINDOW cell AS (PARTITION BY master_row, field)
QUALIFY row_number() OVER (cell ORDER BY source_seq DESC, writes.row_seq DESC) = 1
