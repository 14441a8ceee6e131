-- uses: call_facts
SELECT account, userIdentity.accessKeyId AS access_key_id, dt, min(principal) AS principal, count(*) AS calls,
  count(*) FILTER (readOnly = 'false') AS changing_calls,
  max(dt) OVER earlier AS previous_dt, day - max(day) OVER earlier - 1 AS idle_days
FROM call_facts
WHERE userIdentity.accessKeyId <> '' AND day IS NOT NULL
GROUP BY account, userIdentity.accessKeyId, dt, day
WINDOW earlier AS (
  PARTITION BY userIdentity.accessKeyId ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY idle_days >= 14
