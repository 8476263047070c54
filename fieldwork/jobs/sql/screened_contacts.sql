-- The registered hubs' contacts, each with its payload and the reason to reject it, if any.
SELECT hub, row_seq, first_name, last_name, email, date_joined,
       CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = left(date_joined, 19) AND year(parsed) > 0
            THEN parsed END AS joined_at,
       CASE WHEN coalesce(email, '') = '' THEN 'missing email'
            WHEN joined_at IS NULL THEN 'invalid join date' END AS error,
       json_object(
           'firstName', first_name, 'lastName', last_name,
           'emails', [json_object('email', email, 'isSubscribed', 'true')]
       )::VARCHAR AS payload
FROM (SELECT *, try_strptime(left(date_joined, 19), '%Y-%m-%d %H:%M:%S') AS parsed FROM roster)
WHERE row_seq > 3 AND hub IN (SELECT hub_name FROM hubs)
