-- uses: rated_bucket_changes
SELECT account, dt, eventTime, eventName, eventSource, sourceIPAddress, userAgent, errorCode,
  request['bucketName'] AS bucket_name, assessment
FROM rated_bucket_changes
