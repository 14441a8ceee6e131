-- uses: hunt_auth_anomalies, final_verdicts
SELECT eventName, errorCode, count(*) AS finding_count,
  count(DISTINCT (account, principal, dt)) FILTER (verdict = 'benign') AS benign_cases,
  count(DISTINCT (account, principal, dt)) FILTER (verdict = 'malicious') AS malicious_cases,
  benign_cases >= 5 AND benign_cases >= 20 * malicious_cases AS suggested
FROM hunt_auth_anomalies LEFT JOIN final_verdicts USING (account, principal, dt)
GROUP BY eventName, errorCode
