-- Each call with the scalar payload members that the jobs read, as maps from path to text.
-- uses: call_facts
SELECT *,
  map_from_entries([
    (path, CASE WHEN json_valid(requestParameters) THEN
             CASE WHEN json_type(requestParameters, '$.' || path) NOT IN ('OBJECT', 'ARRAY', 'NULL')
                  THEN json_extract_string(requestParameters, '$.' || path) END END)
    FOR path IN [
      'userName', 'roleName', 'groupName', 'policyArn', 'name', 'bucketName', 'roleArn', 'accessKeyId',
      'PublicAccessBlockConfiguration.BlockPublicAcls', 'PublicAccessBlockConfiguration.IgnorePublicAcls',
      'PublicAccessBlockConfiguration.BlockPublicPolicy', 'PublicAccessBlockConfiguration.RestrictPublicBuckets'
    ]
  ]) AS request,
  map_from_entries([
    (path, CASE WHEN json_valid(responseElements) THEN
             CASE WHEN json_type(responseElements, '$.' || path) NOT IN ('OBJECT', 'ARRAY', 'NULL')
                  THEN json_extract_string(responseElements, '$.' || path) END END)
    FOR path IN ['accessKey.accessKeyId', 'credentials.accessKeyId']
  ]) AS response,
  CASE WHEN json_valid(additionalEventData) THEN
    CASE WHEN json_type(additionalEventData, '$.MFAUsed') NOT IN ('OBJECT', 'ARRAY', 'NULL')
         THEN json_extract_string(additionalEventData, '$.MFAUsed') END END AS console_mfa
FROM call_facts
