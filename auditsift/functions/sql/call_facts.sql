-- The event table with the values that the jobs derive from a single row.
SELECT *,
  CASE WHEN regexp_full_match(eventTime, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
       THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_time,
  delivered_at AT TIME ZONE 'UTC' AS delivered,
  (epoch_us(delivered) - epoch_us(event_time)) // 1000000 AS lag_seconds,
  time_bucket(INTERVAL 5 MINUTE, event_time) AS bucket_start,
  CASE WHEN regexp_full_match(dt, '\d{4}/\d\d/\d\d') THEN try_cast(replace(dt, '/', '-') AS DATE) END AS day,
  CASE WHEN eventSource IS NOT NULL THEN split_part(eventSource, '.', 1) END AS service,
  service || ':' || eventName AS api,
  userIdentity.userName AS actor,
  coalesce(userIdentity.userName, userIdentity.arn) AS principal,
  userIdentity.invokedBy IS NULL AS direct,
  direct AND coalesce(userIdentity.type <> 'AWSService', false) AS strictly_direct,
  errorCode IS NULL AS successful,
  event_time IS NOT NULL AS timed
FROM audit_events
