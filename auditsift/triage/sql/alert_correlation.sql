-- uses: call_facts
SELECT alert_id, alerts.account, alert_type, access_key_id, count(event_time) AS calls, count(errorCode)
  AS failed_calls,
  count(*) FILTER (readOnly = 'false') AS changing_calls, count(DISTINCT api) AS distinct_apis,
  min(event_time) AS first_call
FROM (
  SELECT * FROM detector_alerts
  QUALIFY row_number() OVER (
    PARTITION BY alert_id
    ORDER BY updated_at DESC, last_seen DESC, first_seen DESC, access_key_id DESC, alert_type DESC, account DESC
  ) = 1
) AS alerts
LEFT JOIN call_facts ON call_facts.account = alerts.account AND userIdentity.accessKeyId = access_key_id
  AND event_time >= (first_seen AT TIME ZONE 'UTC') - INTERVAL 300 SECOND
  AND event_time <= (last_seen AT TIME ZONE 'UTC') + INTERVAL 300 SECOND
GROUP BY ALL
