-- uses: calls_deduplicated
SELECT right(regexp_replace(voter_phone, '[^0-9]', '', 'g'), 10) AS phone, count(*) AS dials
FROM calls_deduplicated
WHERE phone <> ''
GROUP BY phone
