-- uses: normalized_master
SELECT row_seq, email, phone,
       min(row_seq) FILTER (email IS NOT NULL) OVER (
           PARTITION BY email ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS same_email_row,
       min(row_seq) FILTER (phone IS NOT NULL) OVER (
           PARTITION BY phone ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS same_phone_row
FROM normalized_master
QUALIFY same_email_row IS NOT NULL OR same_phone_row IS NOT NULL
