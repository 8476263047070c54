-- uses: results_by_phonebank
SELECT date_called, state, dials, talking_to_correct_person_total, ids, positive_ids, vote_triple_total
FROM results_by_phonebank
