-- uses: trail_outages
SELECT trail_outages.*, (epoch_us(start_time) - epoch_us(stop_time)) // 1000000 AS upper_bound_s,
  if(start_time IS NULL, NULL, count(event_time)) AS events_inside,
  (epoch_us(max(event_time)) - epoch_us(stop_time)) // 1000000 AS last_event_offset_s
FROM trail_outages
LEFT JOIN call_facts ON call_facts.account = trail_outages.account AND event_time > stop_time
  AND event_time < start_time
GROUP BY trail_outages.account, trail_name, stop_time, start_time
