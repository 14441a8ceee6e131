WITH direct_calls AS (
  SELECT *, coalesce(userIdentity.userName, userIdentity.arn) AS principal,
    CASE WHEN regexp_full_match(eventTime, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
         THEN try_cast(eventTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_time,
    CASE WHEN json_valid(responseElements) THEN
      CASE WHEN json_type(responseElements, '$.credentials.accessKeyId') NOT IN ('OBJECT', 'ARRAY', 'NULL')
           THEN json_extract_string(responseElements, '$.credentials.accessKeyId') END END AS issued
  FROM (FROM audit_events UNION ALL BY NAME FROM session_events)
  WHERE userIdentity.invokedBy IS NULL
), opened AS (
  SELECT account, issued AS access_key_id, event_time AS created_time, principal AS created_by,
    sourceIPAddress AS created_from
  FROM direct_calls
  WHERE split_part(eventSource, '.', 1) = 'sts' AND eventName = 'AssumeRole' AND userIdentity.type <> 'AWSService'
    AND errorCode IS NULL AND event_time IS NOT NULL AND issued IS NOT NULL AND sourceIPAddress IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account, issued ORDER BY event_time, principal, sourceIPAddress) = 1
)
SELECT opened.*, count(*) AS calls, count(DISTINCT sourceIPAddress) AS source_ips,
  count(DISTINCT sourceIPAddress) FILTER (sourceIPAddress <> created_from) AS other_ips,
  min(epoch_us(event_time) - epoch_us(created_time)) // 1000000 AS seconds_to_first_use, max(event_time) AS last_used
FROM opened
JOIN direct_calls ON userIdentity.accessKeyId = access_key_id AND event_time >= created_time
GROUP BY ALL
HAVING other_ips > 0
