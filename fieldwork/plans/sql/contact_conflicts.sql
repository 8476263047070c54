-- uses: contact_actions
SELECT least(email_row, phone_row) AS row_a, greatest(email_row, phone_row) AS row_b,
       count(*) AS signups, count(DISTINCT source_seq) AS sources
FROM contact_actions
WHERE email_row <> phone_row
GROUP BY ALL
