-- uses: call_payloads
SELECT account, dt, eventId, eventSource, eventName,
  request['userName'] AS user_name, request['policyArn'] AS policy_arn, request['bucketName'] AS bucket_name
FROM call_payloads
WHERE requestParameters IS NOT NULL
