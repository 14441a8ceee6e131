-- uses: call_facts, day_span
SELECT dt, eventSource, eventName, count(*) AS calls, count(errorCode) AS failed_calls,
  count(DISTINCT actor) AS user_names,
  count(*) FILTER (userIdentity.sessionContext.attributes.mfaAuthenticated = 'true') AS mfa_calls
FROM call_facts
WHERE day = (SELECT latest_day FROM day_span)
GROUP BY ALL
