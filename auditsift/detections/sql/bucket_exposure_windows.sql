-- uses: call_payloads
WITH used AS (
  SELECT account, request['bucketName'] AS bucket_name, event_time, eventName,
    CASE eventName
      WHEN 'DeleteBucket' THEN false
      WHEN 'DeleteBucketPublicAccessBlock' THEN true
      WHEN 'PutBucketPublicAccessBlock' THEN len([
        entry FOR entry IN map_entries(request) IF entry.key LIKE 'PublicAccessBlock%' AND entry.value = 'true'
      ]) < 4 END AS opens
  FROM call_payloads
  WHERE service = 's3' AND successful AND timed AND bucket_name IS NOT NULL
), turns AS (
  SELECT * FROM used WHERE opens IS NOT NULL
  QUALIFY opens <> lag(opens, 1, false) OVER (PARTITION BY account, bucket_name ORDER BY event_time, opens DESC)
), periods AS (
  SELECT account, bucket_name, event_time AS opened_time,
    lead(event_time) OVER (PARTITION BY account, bucket_name ORDER BY event_time, opens DESC) AS closed_time
  FROM turns QUALIFY opens
)
SELECT *, (epoch_us(closed_time) - epoch_us(opened_time)) // 1000000 AS exposed_seconds,
  (SELECT count(*) FROM used
   WHERE used.account = periods.account AND used.bucket_name = periods.bucket_name
     AND eventName IN ('PutBucketPolicy', 'DeleteBucketPolicy', 'PutBucketAcl')
     AND event_time >= opened_time AND (closed_time IS NULL OR event_time < closed_time)) AS access_changes
FROM periods
