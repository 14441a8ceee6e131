-- uses: creation_calls, rated_bucket_changes
SELECT account, dt, 'hunt_account_creation' AS hunt, 'T1136.003' AS technique, event_time, eventName, principal,
  sourceIPAddress, NULL AS assessment, 'INFO' AS severity, coalesce(request['userName'], request['roleName']) AS target
FROM creation_calls
UNION ALL
SELECT account, dt, 'hunt_bucket_weakening', 'T1562.001', event_time, eventName, principal,
  sourceIPAddress, assessment, split_part(assessment, ' ', 1), request['bucketName']
FROM rated_bucket_changes
