-- uses: call_facts, final_verdicts
WITH sightings AS (
  SELECT indicator_kind, indicator, account, principal, dt, count(*) AS calls,
    min(event_time) AS first_time, max(event_time) AS last_time
  FROM (
    SELECT *, unnest(['address', 'agent']) AS indicator_kind, unnest([sourceIPAddress, userAgent]) AS indicator
    FROM call_facts
    WHERE direct
  )
  WHERE indicator <> ''
  GROUP BY ALL
)
SELECT indicator_kind, indicator, account, principal, dt,
  count(*) FILTER (verdict = 'malicious') OVER same AS malicious_cases,
  count(*) FILTER (verdict = 'benign') OVER same AS benign_cases, calls, first_time, last_time, verdict
FROM sightings LEFT JOIN final_verdicts USING (account, principal, dt)
WINDOW same AS (PARTITION BY indicator_kind, indicator)
QUALIFY malicious_cases > benign_cases AND verdict IS DISTINCT FROM 'malicious'
