-- uses: call_payloads
WITH minted AS (
  SELECT account, response['accessKey.accessKeyId'] AS access_key_id, event_time AS created_time,
    principal AS created_by, sourceIPAddress AS created_from
  FROM call_payloads
  WHERE api = 'iam:CreateAccessKey' AND successful AND timed AND access_key_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account, access_key_id ORDER BY event_time, principal, sourceIPAddress) = 1
)
SELECT minted.*, count(event_time) AS calls, count(DISTINCT sourceIPAddress) AS source_ips,
  count(DISTINCT sourceIPAddress) FILTER (sourceIPAddress IS DISTINCT FROM created_from) AS other_ips,
  min(epoch_us(event_time) - epoch_us(created_time)) // 1000000 AS seconds_to_first_use, max(event_time) AS last_used
FROM minted
LEFT JOIN call_facts ON userIdentity.accessKeyId = access_key_id AND event_time >= created_time
GROUP BY ALL
