-- uses: call_facts
SELECT account, resource_arn, count(*) AS change_count, count(DISTINCT principal) AS principals,
  min(event_time) AS first_change, max(event_time) AS last_change,
  first(api ORDER BY event_time DESC, api, principal) AS last_api,
  first(principal ORDER BY event_time DESC, api, principal) AS last_principal
FROM (
  SELECT *, unnest(list_distinct([resource.arn FOR resource IN resources])) AS resource_arn
  FROM call_facts WHERE successful AND timed AND readOnly = 'false'
)
GROUP BY ALL
