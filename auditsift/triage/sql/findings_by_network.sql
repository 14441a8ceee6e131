-- uses: findings
WITH addresses AS (
  SELECT sourceIPAddress, count(*) AS finding_count, count(*) FILTER (severity IN ('CRITICAL', 'HIGH')) AS serious_count
  FROM findings WHERE sourceIPAddress IS NOT NULL GROUP BY ALL
), bits AS (
  SELECT address, array_to_string([lpad(bin(try_cast(octet AS INTEGER)), 8, '0')
    FOR octet IN string_split(address, '.')], '')
    AS bits
  FROM (SELECT sourceIPAddress AS address FROM addresses UNION SELECT split_part(cidr, '/', 1) FROM ip_ranges)
  WHERE regexp_full_match(address || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
), networks AS (
  SELECT ip_ranges.*, left(bits, try_cast(split_part(cidr, '/', 2) AS INTEGER)) AS prefix
  FROM ip_ranges JOIN bits ON address = split_part(cidr, '/', 1)
  WHERE regexp_full_match(cidr, '[^/]*/(3[0-2]|[12]?\d)')
)
SELECT sourceIPAddress, range_id, cidr, network_kind, finding_count, serious_count
FROM addresses
LEFT JOIN bits ON address = sourceIPAddress
LEFT JOIN networks ON starts_with(bits, prefix)
QUALIFY row_number() OVER (PARTITION BY sourceIPAddress ORDER BY length(prefix) DESC, range_id) = 1
