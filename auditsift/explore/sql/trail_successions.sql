-- uses: rated_trail_changes
SELECT account, dt, trail_name, event_time, eventName, next_trail_event_time, next_trail_event FROM rated_trail_changes
