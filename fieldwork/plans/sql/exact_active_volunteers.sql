-- uses: hub_signups
SELECT day::DATE AS report_date, count(DISTINCT email) AS volunteers
FROM generate_series(DATE '2020-01-01', DATE '2021-06-01', INTERVAL 1 DAY) days(day)
LEFT JOIN hub_signups ON start_date::DATE BETWEEN day::DATE - 59 AND day::DATE
GROUP BY day
