-- uses: source_contacts, normalized_master
WITH records AS (
    FROM normalized_master UNION ALL BY NAME FROM source_contacts
), pairings AS (
    SELECT source_seq, phone, email AS own, nullif(lag(email) OVER sheet, email) AS above,
           nullif(lead(email) OVER sheet, email) AS below
    FROM source_contacts
    WINDOW sheet AS (PARTITION BY source_seq ORDER BY row_seq)
), checked AS (
    SELECT source_seq, whose,
           EXISTS (
               FROM records r
               WHERE r.email = p.email AND r.phone = p.phone AND r.source_seq IS DISTINCT FROM p.source_seq
           ) AS seen_elsewhere
    FROM (FROM pairings UNPIVOT INCLUDE NULLS (email FOR whose IN (own, above, below))) p
)
SELECT source_seq, count(*) FILTER (seen_elsewhere AND whose = 'own') AS own_phones,
       count(*) FILTER (seen_elsewhere AND whose = 'above') AS phones_of_row_above,
       count(*) FILTER (seen_elsewhere AND whose = 'below') AS phones_of_row_below,
       greatest(phones_of_row_above, phones_of_row_below) > greatest(own_phones, 1) AS is_shifted
FROM checked
GROUP BY source_seq
