-- uses: sync_marks
SELECT hub, mark AS gap_start, lead(mark) OVER (PARTITION BY hub ORDER BY mark) AS gap_end,
       date_diff('second', mark, coalesce(gap_end, TIMESTAMP '2021-06-01')) AS gap_seconds
FROM (SELECT DISTINCT * FROM sync_marks WHERE mark <= TIMESTAMP '2021-06-01')
WHERE hub IN (SELECT hub_name FROM hubs)
QUALIFY gap_seconds > 14 * 86400
