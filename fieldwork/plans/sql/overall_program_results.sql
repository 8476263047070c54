-- uses: measures_at_every_grain
SELECT * EXCLUDE (summed_over, service_account, date_called, state)
FROM measures_at_every_grain
WHERE summed_over = 7
