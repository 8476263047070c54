-- uses: subscribers_missed, roster_sync
SELECT hub, row_seq, joined_at,
       json_object(
           'firstName', first_name, 'lastName', last_name,
           'emails', [json_object('email', email, 'isSubscribed', 'true')]
       )::VARCHAR AS payload
FROM subscribers_missed JOIN roster_sync USING (hub, email)
