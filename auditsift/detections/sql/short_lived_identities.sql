-- uses: call_payloads
WITH moments AS (
  SELECT account, if(eventName LIKE '%User', 'user', 'access_key') AS identity_kind,
    CASE eventName WHEN 'CreateAccessKey' THEN response['accessKey.accessKeyId']
                   WHEN 'DeleteAccessKey' THEN request['accessKeyId']
                   ELSE request['userName'] END AS identity_name,
    eventName LIKE 'Create%' AS creates, event_time, min(principal) AS principal
  FROM call_payloads
  WHERE service = 'iam' AND successful AND timed AND regexp_full_match(eventName, '(Create|Delete)(User|AccessKey)')
  GROUP BY ALL
)
SELECT account, identity_kind, identity_name, made.event_time AS created_time, gone.event_time AS deleted_time,
  (epoch_us(deleted_time) - epoch_us(created_time)) // 1000000 AS lifetime_seconds,
  made.principal AS created_by, gone.principal AS deleted_by
FROM moments AS made JOIN moments AS gone USING (account, identity_kind, identity_name)
WHERE made.creates AND NOT gone.creates AND deleted_time >= created_time AND lifetime_seconds <= 3600
QUALIFY row_number() OVER (PARTITION BY account, identity_kind, identity_name, created_time ORDER BY deleted_time) = 1
