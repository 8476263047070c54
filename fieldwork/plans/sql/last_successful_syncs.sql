-- uses: sync_marks
SELECT hub, max(mark) AS last_sync, count(*) - count(mark) AS bad_marks FROM sync_marks GROUP BY ALL
