-- uses: findings
SELECT environment, technique, severity, count(*) AS finding_count, count(DISTINCT account) AS accounts,
  count(DISTINCT (account, principal)) FILTER (principal IS NOT NULL) AS principals
FROM (
  SELECT findings.*, coalesce(environment, 'unknown') AS environment
  FROM findings LEFT JOIN org_accounts USING (account)
)
GROUP BY CUBE (environment, technique, severity)
HAVING finding_count > 0
