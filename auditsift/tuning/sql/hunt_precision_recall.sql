-- uses: findings, final_verdicts, severity_scale
WITH flagged AS (
  SELECT DISTINCT hunt, cutoff.severity, account, principal, dt, verdict
  FROM findings
  JOIN final_verdicts USING (account, principal, dt)
  JOIN severity_scale AS own USING (severity)
  JOIN severity_scale AS cutoff ON own.weight >= cutoff.weight
), counts AS (
  SELECT hunt, severity AS min_severity, count(*) FILTER (verdict = 'malicious') AS true_cases,
    count(*) FILTER (verdict = 'benign') AS false_cases
  FROM (SELECT * FROM pack_hunts, severity_scale) LEFT JOIN flagged USING (hunt, severity)
  GROUP BY ALL
)
SELECT counts.*, malicious - true_cases AS missed_cases,
  true_cases / nullif(true_cases + false_cases, 0) AS case_precision, true_cases / nullif(malicious, 0) AS case_recall
FROM counts, (SELECT count(*) AS malicious FROM final_verdicts WHERE verdict = 'malicious')
