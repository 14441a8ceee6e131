-- uses: first_sightings
SELECT account, dt, eventId, eventSource, eventName, principal, sourceIPAddress, event_time, first_seen
FROM call_facts LEFT JOIN first_sightings USING (account, dt, principal, sourceIPAddress)
