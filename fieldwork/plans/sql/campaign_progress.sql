-- uses: reported_calls
WITH dated AS (
    SELECT *, contains(lower(first_question), 'talking to correct person') AS reached
    FROM reported_calls
    WHERE date_called IS NOT NULL
), days AS (
    SELECT state, date_called, count(*) AS dials, count(*) FILTER (reached) AS conversations
    FROM dated
    GROUP BY ALL
), first_reached AS (
    SELECT state, voter_id, min(date_called) AS day FROM dated WHERE reached AND voter_id <> '' GROUP BY ALL
)
SELECT *,
       (sum(dials) OVER to_date)::BIGINT AS dials_to_date,
       (sum(conversations) OVER to_date)::BIGINT AS conversations_to_date,
       (SELECT count(*) FROM first_reached f WHERE f.state = days.state AND f.day = days.date_called)
           AS new_voters_reached,
       sum(conversations) OVER last_week / sum(dials) OVER last_week AS week_contact_rate
FROM days
WINDOW to_date AS (PARTITION BY state ORDER BY date_called),
       last_week AS (PARTITION BY state ORDER BY date_called RANGE INTERVAL 6 DAYS PRECEDING)
