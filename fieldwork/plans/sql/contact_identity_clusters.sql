-- uses: clustered_records
SELECT member.source_seq, member.row_seq,
       head.source_seq AS cluster_source_seq, head.row_seq AS cluster_row_seq,
       count(*) OVER (PARTITION BY member.cluster) AS cluster_size
FROM clustered_records member JOIN clustered_records head ON head.record = member.cluster
