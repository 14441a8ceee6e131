-- uses: call_facts
WITH gaps AS (
  SELECT eventSource, eventName,
    (epoch_us(event_time) - epoch_us(lag(event_time) OVER series)) // 1000000 AS gap
  FROM (
    SELECT DISTINCT eventSource, eventName, account, principal, event_time
    FROM call_facts WHERE timed AND principal IS NOT NULL
  )
  WINDOW series AS (PARTITION BY eventSource, eventName, account, principal ORDER BY event_time)
)
SELECT eventSource, eventName, count(*) AS calls,
  count(*) FILTER (errorCode = 'AccessDenied') AS denied_calls,
  count(*) FILTER (NOT direct OR userIdentity.type = 'AWSService') AS service_calls,
  count(DISTINCT (account, principal)) FILTER (principal IS NOT NULL) AS principals,
  (SELECT median(gap) FROM gaps
   WHERE gaps.eventSource IS NOT DISTINCT FROM call_facts.eventSource
     AND gaps.eventName IS NOT DISTINCT FROM call_facts.eventName) AS median_repeat_seconds
FROM call_facts
GROUP BY eventSource, eventName
