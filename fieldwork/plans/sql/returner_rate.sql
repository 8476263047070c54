-- uses: top_callers
SELECT total_shifts AS shifts_attended, count(*) AS callers FROM top_callers GROUP BY ALL ORDER BY ALL
