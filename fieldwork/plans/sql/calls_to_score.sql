-- uses: call_outcomes
SELECT id, reached FROM call_outcomes WHERE date_called >= '2020-10-19'
