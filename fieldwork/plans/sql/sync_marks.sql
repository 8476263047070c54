-- A mark is readable if writing its time out again gives the same text.
SELECT hub,
       CASE WHEN strftime(parsed, '%m/%d/%Y %H:%M:%S') = date_of_sync_success AND year(parsed) > 0
            THEN parsed END AS mark
FROM (SELECT *, try_strptime(date_of_sync_success, '%m/%d/%Y %H:%M:%S') AS parsed FROM sync_control)
