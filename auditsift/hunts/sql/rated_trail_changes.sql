-- Each change to a trail with its successor, rated.
-- uses: call_payloads
SELECT account, dt, event_time, eventName, actor, request['name'] AS trail_name, sourceIPAddress, errorCode,
  lead(event_time) OVER trail AS next_trail_event_time,
  lead(eventName) OVER trail AS next_trail_event,
  if(eventName = 'StopLogging', (epoch_us(next_trail_event_time) - epoch_us(event_time)) // 1000000, NULL)
    AS seconds_until_next,
  assessment, principal
FROM call_payloads
JOIN (VALUES
  ('StopLogging', 'HIGH - logging disabled'),
  ('StartLogging', 'INFO'),
  ('DeleteTrail', 'CRITICAL - trail destroyed'),
  ('UpdateTrail', 'MEDIUM - trail reconfigured'),
  ('PutEventSelectors', 'MEDIUM - capture scope changed'),
  ('RemoveTags', 'INFO')
) ratings(eventName, assessment) USING (eventName)
WHERE service = 'cloudtrail' AND direct
WINDOW trail AS (
  PARTITION BY account, dt, request['name']
  ORDER BY event_time, eventId, eventName, actor, sourceIPAddress, errorCode, principal
)
