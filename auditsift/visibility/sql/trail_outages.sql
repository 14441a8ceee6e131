-- Each stop of a trail with the first start at or after it.
-- uses: call_payloads
WITH switches AS (
  SELECT DISTINCT account, request['name'] AS trail_name, eventName, event_time
  FROM call_payloads
  WHERE service = 'cloudtrail' AND successful AND timed AND request['name'] IS NOT NULL
)
SELECT account, trail_name, event_time AS stop_time,
  (SELECT min(event_time) FROM switches AS starts
   WHERE eventName = 'StartLogging' AND starts.account = stops.account AND starts.trail_name = stops.trail_name
     AND starts.event_time >= stops.event_time) AS start_time
FROM switches AS stops
WHERE eventName = 'StopLogging'
