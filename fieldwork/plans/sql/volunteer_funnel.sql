-- uses: form_submissions, hub_signups
WITH respondents AS (
    SELECT spreadsheet_id, lower(email) AS address, min(submitted_at) AS started
    FROM form_submissions
    WHERE email IS NOT NULL AND submitted_at IS NOT NULL
    GROUP BY ALL
), followed AS (
    SELECT spreadsheet_id, address, bool_or(attended) AS came,
           min(epoch_us(created_date) - epoch_us(started)) / 3.6e9 AS wait_hours
    FROM respondents
    LEFT JOIN hub_signups
           ON lower(email) = address AND created_date BETWEEN started AND started + INTERVAL 60 DAYS
    GROUP BY ALL
)
SELECT spreadsheet_id, count(*) AS respondents, count(wait_hours) AS signed_up,
       count(*) FILTER (came) AS attended, median(wait_hours) AS median_hours_to_signup
FROM followed
GROUP BY ALL
