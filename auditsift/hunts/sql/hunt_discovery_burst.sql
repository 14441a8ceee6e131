-- uses: discovery_buckets
SELECT *,
  CASE WHEN distinct_apis >= 8 AND distinct_services >= 4 THEN 'HIGH - broad enumeration'
       WHEN distinct_apis >= 5 THEN 'MEDIUM - multi-service recon'
       ELSE 'LOW' END AS assessment
FROM discovery_buckets
WHERE distinct_apis >= 3
