-- uses: caller_shifts
WITH totals AS (
    SELECT email, max(caller_name) AS caller_name, count(*) AS total_shifts,
           sum(minutes_in_ready) AS minutes_in_ready, sum(total_dials)::BIGINT AS total_dials
    FROM caller_shifts
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY total_dials DESC NULLS LAST, email NULLS LAST) AS place
FROM totals
