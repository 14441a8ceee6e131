-- uses: call_facts
SELECT account, dt, eventId, eventSource, eventName, event_time, bucket_start FROM call_facts
