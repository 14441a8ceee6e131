-- Calls that touch a bucket's protections, rated.
-- uses: call_payloads
SELECT *
FROM call_payloads
JOIN (VALUES
  ('DeleteBucketPublicAccessBlock', 'CRITICAL - public access block removed'),
  ('PutBucketPublicAccessBlock', 'HIGH - public access block modified'),
  ('PutBucketPolicy', 'HIGH - bucket policy rewritten'),
  ('DeleteBucketPolicy', 'HIGH - bucket policy removed'),
  ('PutBucketAcl', 'MEDIUM - bucket ACL changed'),
  ('DeleteBucketEncryption', 'HIGH - encryption disabled'),
  ('PutBucketLogging', 'MEDIUM - access logging changed'),
  ('DeleteBucketLifecycle', 'LOW - lifecycle removed')
) ratings(eventName, assessment) USING (eventName)
WHERE service = 's3'
