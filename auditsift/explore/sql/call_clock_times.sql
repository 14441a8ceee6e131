-- uses: call_facts
SELECT account, dt, eventId, eventSource, eventName, event_time,
  date_trunc('minute', event_time) AS minute_start, date_trunc('hour', event_time) AS hour_start
FROM call_facts
