-- uses: call_facts
WITH spaced AS (
  SELECT *, event_time - INTERVAL 15 MINUTE
    > lag(event_time) OVER (PARTITION BY account, principal, sourceIPAddress ORDER BY event_time) AS after_gap
  FROM call_facts
  WHERE strictly_direct AND timed AND principal IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY account, principal,
    sourceIPAddress ORDER BY event_time) AS session
  FROM spaced
)
SELECT account, principal, sourceIPAddress, min(event_time) AS first_time, max(event_time) AS last_time,
  count(*) AS calls, count(errorCode) AS failed_calls, count(*) FILTER (readOnly = 'false') AS changing_calls
FROM numbered
GROUP BY account, principal, sourceIPAddress, session
