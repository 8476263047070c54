SELECT row_seq, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(lower(email), '') AS email,
       nullif(right(regexp_replace(phone, '[^0-9]', '', 'g'), 10), '') AS phone
FROM master_contacts
WHERE row_seq > 2
