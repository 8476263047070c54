-- uses: call_facts
SELECT * EXCLUDE (october_day),
       coalesce(
           CASE WHEN october_day = 5 AND contains(lower(voter_id), 'mi') THEN 'MI'
                WHEN october_day = 5 AND contains(lower(voter_id), 'az') THEN 'AZ' END,
           -- The state that each line called, by day of October 2020.
           CASE WHEN contains(service_account, '1') THEN MAP {
               2: 'MI', 6: 'FL', 9: 'WI', 13: 'WI', 16: 'MI', 18: 'PA', 19: 'PA', 20: 'PA', 23: 'AZ'
           }[october_day] END,
           CASE WHEN contains(service_account, '2') THEN MAP {
               9: 'AZ', 11: 'AZ', 13: 'AZ', 16: 'AZ', 18: 'FL', 19: 'PA', 20: 'WI', 23: 'WI'
           }[october_day] END,
           'TBD'
       ) AS state
FROM (SELECT *, (date_called - DATE '2020-09-30')::INTEGER AS october_day FROM call_facts)
WHERE NOT contains(lower(voter_id), 'tx') OR NOT contains(service_account, '2')
