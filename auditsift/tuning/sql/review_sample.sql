-- uses: findings
SELECT hunt, severity,
  sha256(array_to_string([
    coalesce(part, '<null>')
    FOR part IN [account, dt, hunt, epoch_us(event_time)::VARCHAR, eventName, principal, sourceIPAddress, assessment]
  ], '|')) AS draw,
  account, dt, event_time, eventName, principal, sourceIPAddress, assessment,
  count(*) OVER (PARTITION BY hunt, severity) AS stratum_size
FROM (SELECT DISTINCT * FROM findings)
QUALIFY row_number() OVER (PARTITION BY hunt, severity ORDER BY draw) <= 25
