-- uses: findings, severity_scale
WITH spaced AS (
  SELECT *, event_time > lag(event_time) OVER (PARTITION BY account, principal ORDER BY event_time) + INTERVAL 30 MINUTE
    AS after_gap
  FROM findings JOIN severity_scale USING (severity)
  WHERE principal IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY account, principal ORDER BY event_time) AS incident
  FROM spaced
)
SELECT account, principal, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS finding_count,
  count(DISTINCT sourceIPAddress) AS source_ips, string_agg(DISTINCT technique, ', ' ORDER BY technique) AS techniques,
  arg_max(severity, weight) AS worst_severity
FROM numbered
GROUP BY account, principal, incident
HAVING max(weight) >= 3
