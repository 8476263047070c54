SELECT hub, row_seq, email, min(row_seq) OVER same AS first_row_seq, count(*) OVER same AS copies
FROM roster
WHERE row_seq > 3 AND email <> ''
WINDOW same AS (PARTITION BY hub, email)
QUALIFY row_seq > first_row_seq
