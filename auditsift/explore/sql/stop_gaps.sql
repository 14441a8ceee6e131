-- uses: rated_trail_changes
SELECT account, dt, trail_name, event_time, seconds_until_next FROM rated_trail_changes WHERE eventName = 'StopLogging'
