-- uses: call_payloads
WITH attempts AS (
  SELECT account, dt, principal, request['roleArn'] AS role, event_time, successful, errorCode = 'AccessDenied'
    AS denied,
    min(event_time) FILTER (errorCode = 'AccessDenied') OVER (PARTITION BY account, dt, principal) AS first_denied
  FROM call_payloads
  WHERE api = 'sts:AssumeRole' AND direct AND timed AND principal IS NOT NULL AND role IS NOT NULL
)
SELECT account, dt, principal, count(DISTINCT role) FILTER (denied) AS denied_roles,
  string_agg(DISTINCT role, ', ' ORDER BY role) FILTER (denied) AS roles_tried, first_denied,
  max(event_time) FILTER (denied) AS last_denied,
  count(DISTINCT role) FILTER (successful AND event_time >= first_denied) AS entered_roles
FROM attempts
GROUP BY ALL
HAVING denied_roles >= 3
