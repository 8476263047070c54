-- uses: new_members, last_successful_syncs
SELECT hub, email, date_trunc('second', date_joined) AS joined_at, last_sync,
       (last_sync::DATE - date_joined::DATE)::INTEGER AS days_behind
FROM new_members JOIN last_successful_syncs USING (hub)
WHERE joined_at <= last_sync
