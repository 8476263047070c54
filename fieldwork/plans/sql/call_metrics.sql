-- uses: measures_at_every_grain
SELECT * EXCLUDE (summed_over) FROM measures_at_every_grain WHERE summed_over = 0
