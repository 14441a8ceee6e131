-- uses: call_facts
SELECT account, dt, bucket_start, principal, sourceIPAddress, count(*) AS call_count FROM call_facts GROUP BY ALL
