-- uses: voter_contact_history, calls_deduplicated, do_not_call_list
WITH latest_numbers AS (
    SELECT lower(voter_id) AS voter, right(regexp_replace(voter_phone, '[^0-9]', '', 'g'), 10) AS phone
    FROM calls_deduplicated
    WHERE phone <> ''
    QUALIFY row_number() OVER (PARTITION BY voter ORDER BY date_called DESC NULLS LAST, id DESC) = 1
)
SELECT voter_id, phone, attempts, last_called,
       row_number() OVER (ORDER BY attempts, last_called NULLS FIRST, voter_id) AS place
FROM voter_contact_history JOIN latest_numbers ON voter = voter_id ANTI JOIN do_not_call_list USING (phone)
WHERE conversations = 0
