-- uses: reported_calls
SELECT if(grouping(state) = 0, 's', '-') || if(grouping(date_called) = 0, 'd', '-')
           || if(grouping(service_account) = 0, 'l', '-') AS grain,
       state, date_called, service_account,
       count(*) AS dials,
       count(DISTINCT voter_id) AS voters,
       count(*) FILTER (contains(lower(first_question), 'talking to correct person')) AS conversations,
       count(scale_answer) AS ids,
       count(*) FILTER (rating >= 6) AS positive_ids,
       conversations / dials AS talked_to_correct_voter_rate,
       avg((rating >= 7)::INTEGER) AS positive_id_rate
FROM reported_calls
GROUP BY CUBE (state, date_called, service_account)
HAVING count(*) > 0
