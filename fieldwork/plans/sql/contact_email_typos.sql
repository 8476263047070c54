-- uses: normalized_master
-- Two emails are one edit apart if they are the same around one spot, which holds a character in
-- at least one of them.
WITH emails AS (
    SELECT email, min(row_seq) AS first_row FROM normalized_master WHERE email IS NOT NULL GROUP BY ALL
), spots AS (
    SELECT email, first_row, left(email, cut) AS before, substr(email, cut + 1 + unnest([0, 1])) AS after
    FROM (SELECT *, unnest(range(length(email) + 1)) AS cut FROM emails)
)
SELECT DISTINCT a.email AS email_a, b.email AS email_b, a.first_row AS row_a, b.first_row AS row_b
FROM spots a JOIN spots b USING (before, after)
WHERE a.email < b.email
