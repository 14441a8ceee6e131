-- uses: call_facts, day_span
SELECT account, dt, eventId, eventSource, eventName, eventTime FROM call_facts JOIN day_span ON day = latest_day
