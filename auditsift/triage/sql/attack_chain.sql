-- uses: findings
WITH steps AS (
  SELECT DISTINCT account, principal, event_time, hunt, severity IN ('CRITICAL', 'HIGH') AS serious
  FROM findings WHERE principal IS NOT NULL AND event_time IS NOT NULL
), created AS (
  SELECT account, principal, starts.event_time AS discovery_time, min(steps.event_time) AS creation_time
  FROM steps AS starts JOIN steps USING (account, principal)
  WHERE starts.hunt = 'hunt_discovery_burst' AND steps.hunt = 'hunt_account_creation'
    AND steps.event_time >= starts.event_time
  GROUP BY ALL
), escalated AS (
  SELECT created.*, min(event_time) AS escalation_time
  FROM created JOIN steps USING (account, principal)
  WHERE hunt = 'hunt_privilege_escalation' AND serious
    AND event_time BETWEEN creation_time AND discovery_time + INTERVAL 2 HOUR
  GROUP BY ALL
)
SELECT escalated.*, min(event_time) AS evasion_time, if(evasion_time IS NULL, 3, 4) AS stages
FROM escalated
LEFT JOIN steps ON steps.account = escalated.account AND steps.principal = escalated.principal
  AND hunt IN ('hunt_logging_tamper', 'hunt_bucket_weakening') AND serious
  AND event_time BETWEEN escalation_time AND discovery_time + INTERVAL 2 HOUR
GROUP BY escalated.account, escalated.principal, discovery_time, creation_time, escalation_time
