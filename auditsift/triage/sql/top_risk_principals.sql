-- uses: findings, severity_scale
SELECT dt, (row_number() OVER (PARTITION BY dt ORDER BY sum(weight) DESC, account, principal))::INTEGER AS day_rank,
  account, principal, sum(weight)::BIGINT AS risk_score, count(*) AS hunt_count
FROM (
  SELECT account, principal, dt, hunt, max(weight) AS weight
  FROM findings JOIN severity_scale USING (severity) WHERE principal IS NOT NULL GROUP BY ALL
)
GROUP BY account, principal, dt
QUALIFY day_rank <= 10
