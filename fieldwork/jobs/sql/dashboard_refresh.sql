-- uses: overall_program_results, results_by_phonebank, results_by_state, callshifts_by_date, top_callers, returner_rate, minutes_in_ready_by_phonebank, persuasion_effectiveness
WITH charts (chart, row_count, total) AS (
    SELECT 'overall_program_results', count(*), sum(dials) FROM overall_program_results
    UNION ALL SELECT 'results_by_phonebank', count(*), sum(positive_ids) FROM results_by_phonebank
    UNION ALL SELECT 'results_by_state', count(*), sum(talking_to_correct_person_total) FROM results_by_state
    UNION ALL SELECT 'callshifts_by_date', count(*), sum(shifts) FROM callshifts_by_date
    UNION ALL SELECT 'top_callers', count(*), sum(total_dials) FROM top_callers
    UNION ALL SELECT 'returner_rate', count(*), sum(callers) FROM returner_rate
    UNION ALL SELECT 'minutes_in_ready_by_phonebank', count(*), sum(avg_minutes_in_ready)
              FROM minutes_in_ready_by_phonebank
    UNION ALL SELECT 'persuasion_effectiveness', count(*), sum(total_ids) FROM persuasion_effectiveness
)
SELECT chart, row_count, coalesce(total, 0)::DOUBLE AS control_total FROM charts
