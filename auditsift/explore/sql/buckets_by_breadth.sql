-- uses: discovery_buckets
SELECT account, dt, bucket_start, principal, sourceIPAddress, distinct_apis FROM discovery_buckets
