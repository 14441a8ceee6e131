-- uses: login_attempts
SELECT sourceIPAddress, date_trunc('hour', event_time) AS hour_start,
  count(DISTINCT (account, principal)) FILTER (failed) AS failed_targets,
  count(DISTINCT account) FILTER (failed) AS accounts,
  count(DISTINCT (account, principal)) FILTER (NOT failed) AS entered_targets,
  count(*) FILTER (failed) AS failures
FROM login_attempts
WHERE sourceIPAddress IS NOT NULL
GROUP BY ALL
HAVING failed_targets >= 5
