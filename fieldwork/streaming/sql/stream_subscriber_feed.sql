-- uses: screened_contacts
-- When the whole roster arrives in one batch, the first row of each email is the one sent.
SELECT hub, email, min(row_seq) AS row_seq, arg_min(payload, row_seq) AS payload
FROM screened_contacts
WHERE error IS NULL
GROUP BY ALL
