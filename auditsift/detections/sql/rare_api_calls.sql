-- uses: call_facts
WITH used AS (SELECT * FROM call_facts WHERE strictly_direct AND principal IS NOT NULL AND api IS NOT NULL)
SELECT api, account, principal, count(*) OVER (PARTITION BY api) AS api_callers, count(*) AS calls,
  count(errorCode) AS failed_calls, min(dt) AS first_dt, max(dt) AS last_dt
FROM used
WHERE readOnly = 'false'
GROUP BY api, account, principal
QUALIFY api_callers = 1 OR api_callers * 100 <= (SELECT count(DISTINCT (account, principal)) FROM used)
