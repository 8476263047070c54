-- uses: screened_contacts
SELECT DATE '2021-06-01' AS log_date, hub, row_seq, first_name, last_name, email, error,
       left(json_object('email', email, 'date_joined', date_joined)::VARCHAR, 999) AS traceback
FROM screened_contacts
WHERE error IS NOT NULL
