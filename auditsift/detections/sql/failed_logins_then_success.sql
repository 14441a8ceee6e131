-- uses: login_attempts
WITH attempts AS (SELECT DISTINCT * FROM login_attempts)
SELECT account, principal, good.event_time AS login_time, good.sourceIPAddress, count(*) AS failures,
  count(DISTINCT bad.sourceIPAddress) AS failure_ips, min(bad.event_time) AS first_failure
FROM attempts AS good JOIN attempts AS bad USING (account, principal)
WHERE bad.failed AND NOT good.failed
  AND bad.event_time < good.event_time AND bad.event_time >= good.event_time - INTERVAL 900 SECOND
GROUP BY ALL
HAVING failures >= 5
