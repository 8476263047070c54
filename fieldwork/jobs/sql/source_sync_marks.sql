-- uses: source_rows
SELECT source_seq, row_seq, coalesce(synced_pos, width)::INTEGER AS marker_pos,
       coalesce(nullif(cells[synced_pos + 1], ''), '06/01/2021') AS synced_date,
       coalesce(cells[synced_pos + 1], '') = '' AS stamped_now
FROM source_rows
