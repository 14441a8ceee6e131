-- uses: findings
WITH anchored AS (
  SELECT account, principal, anchor_time, event_time, epoch_us(event_time) - epoch_us(anchor_time) AS offset_micros,
    eventId, api, sourceIPAddress, errorCode
  FROM (SELECT *, row_number() OVER () AS call_number FROM call_facts)
  JOIN (SELECT DISTINCT account, principal, event_time AS anchor_time FROM findings WHERE severity = 'CRITICAL')
    USING (account, principal)
  WHERE abs(offset_micros) <= 900000000
  QUALIFY row_number() OVER (PARTITION BY call_number ORDER BY abs(offset_micros), anchor_time) = 1
)
SELECT account, principal, anchor_time,
  row_number() OVER (
    PARTITION BY account, principal, anchor_time ORDER BY event_time, eventId, api, sourceIPAddress, errorCode
  ) AS step_number,
  event_time, offset_micros // 1000000 AS offset_seconds, eventId, api, sourceIPAddress, errorCode
FROM anchored
