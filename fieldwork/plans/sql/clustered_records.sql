-- uses: normalized_master, source_contacts
-- Every record, numbered in order, with the lowest number that a chain of links leads to.
WITH RECURSIVE records AS (
    SELECT *, row_number() OVER (ORDER BY source_seq NULLS FIRST, row_seq) AS record
    FROM (FROM normalized_master UNION ALL BY NAME FROM source_contacts)
), links AS (
    SELECT record AS a, min(record) OVER (PARTITION BY email) AS b FROM records WHERE email IS NOT NULL
    UNION
    SELECT record, min(record) OVER (PARTITION BY phone) FROM records WHERE phone IS NOT NULL
), reached (record, origin) AS (
    SELECT record, record FROM records
    UNION
    SELECT b, origin
    FROM reached JOIN (FROM links UNION SELECT b, a FROM links) ON a = record
    WHERE origin < b
)
SELECT * FROM records JOIN (SELECT record, min(origin) AS cluster FROM reached GROUP BY ALL) USING (record)
