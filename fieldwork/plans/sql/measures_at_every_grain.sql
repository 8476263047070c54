-- uses: reported_calls
SELECT grouping(service_account, date_called, state) AS summed_over,
       service_account, date_called, state,
       count(*) AS dials,
       count(*) FILTER (contains(lower(first_question), 'talking to correct person'))
           AS talking_to_correct_person_total,
       count(*) FILTER (contains(lower(first_question), 'wrong')) AS wrong_number_total,
       count(*) FILTER (contains(lower(first_question), 'refused')) AS refused_total,
       count(scale_answer) AS ids,
       count(*) FILTER (rating >= 6) AS positive_ids,
       count(*) FILTER (regexp_full_match(ballot_ready, 'complete|unregistered_(wi|mi|pa|nc|az|fl)'))
           AS completed_ballot_ready,
       count(votetrip) AS vote_triple_total,
       count(*) FILTER (rating = 1) AS rated_1, count(*) FILTER (rating = 2) AS rated_2,
       count(*) FILTER (rating = 3) AS rated_3, count(*) FILTER (rating = 4) AS rated_4,
       count(*) FILTER (rating = 5) AS rated_5, count(*) FILTER (rating = 6) AS rated_6,
       count(*) FILTER (rating = 7) AS rated_7, count(*) FILTER (rating = 8) AS rated_8,
       count(*) FILTER (rating = 9) AS rated_9, count(*) FILTER (rating = 10) AS rated_10,
       count(*) FILTER (scale_answer LIKE 'not_voting') AS not_voting,
       count(*) FILTER (scale_answer LIKE 'already_voted') AS already_voted,
       count(*) FILTER (scale_answer = 'ineligible') AS ineligible,
       talking_to_correct_person_total / nullif(dials, 0) AS talked_to_correct_voter_rate,
       wrong_number_total / nullif(dials, 0) AS wrong_number_rate,
       refused_total / nullif(dials, 0) AS refused_rate,
       ids / nullif(dials, 0) AS id_rate,
       avg((rating >= 7)::INTEGER) AS positive_id_rate,
       avg((rating = 5)::INTEGER) AS undecided_rate,
       not_voting / nullif(talking_to_correct_person_total, 0) AS not_voting_rate,
       completed_ballot_ready / nullif(talking_to_correct_person_total, 0)
           AS completed_ballot_ready_rate,
       vote_triple_total / nullif(talking_to_correct_person_total, 0) AS vote_triple_rate
FROM reported_calls
GROUP BY GROUPING SETS ((service_account, date_called, state), (date_called, state), ())
