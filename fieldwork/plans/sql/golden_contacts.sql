-- uses: clustered_records
WITH voted AS (
    SELECT *,
           count(first_name) OVER (PARTITION BY cluster, first_name) AS first_name_votes,
           count(last_name) OVER (PARTITION BY cluster, last_name) AS last_name_votes,
           count(email) OVER (PARTITION BY cluster, email) AS email_votes,
           count(phone) OVER (PARTITION BY cluster, phone) AS phone_votes
    FROM clustered_records
)
SELECT max(source_seq) FILTER (record = cluster) AS cluster_source_seq,
       max(row_seq) FILTER (record = cluster) AS cluster_row_seq,
       first(first_name ORDER BY first_name_votes DESC, first_name) AS first_name,
       first(last_name ORDER BY last_name_votes DESC, last_name) AS last_name,
       first(email ORDER BY email_votes DESC, email) AS email,
       first(phone ORDER BY phone_votes DESC, phone) AS phone,
       count(*) AS records, count(*) FILTER (source_seq IS NULL) AS master_rows,
       count(DISTINCT email) AS emails, count(DISTINCT phone) AS phones
FROM voted
GROUP BY cluster
