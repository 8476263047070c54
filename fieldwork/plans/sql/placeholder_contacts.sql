-- uses: source_contacts, normalized_master
SELECT field, value, count(DISTINCT nullif(lower(trim(last_name, ' ')), '')) AS names,
       count(*) AS records, count(*) FILTER (source_seq IS NULL) AS master_rows
FROM (FROM normalized_master UNION ALL BY NAME FROM source_contacts)
UNPIVOT (value FOR field IN (email, phone))
GROUP BY field, value
HAVING names >= 5
