-- uses: caller_shifts
SELECT service_account, minutes_in_ready FROM caller_shifts WHERE NOT isnan(minutes_in_ready)
