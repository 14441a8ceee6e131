-- uses: call_facts
SELECT account, dt, eventId, eventSource, eventName, eventTime, event_time FROM call_facts
