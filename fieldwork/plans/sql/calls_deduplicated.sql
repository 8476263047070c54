SELECT id, max(voter_phone) AS voter_phone, max(voter_id) AS voter_id,
       max(COLUMNS(['date_called', 'service_account', 'caller_login', 'dial_result']))
FROM call_results
GROUP BY id
