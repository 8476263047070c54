SELECT email, session_date, service_account,
       upper(max(caller_name)) AS caller_name,
       sum(minutes_in_ready) AS minutes_in_ready,
       (sum(no_contact) + sum(remove_number_from_list) + sum(talked_to_correct_person))::BIGINT
           AS total_dials
FROM caller_sessions
GROUP BY ALL
