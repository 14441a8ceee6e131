-- uses: call_payloads, final_verdicts
WITH RECURSIVE signed AS (
  SELECT *, nullif(userIdentity.accessKeyId, '') AS own_key, nullif(CASE
      WHEN successful AND api = 'iam:CreateAccessKey' THEN response['accessKey.accessKeyId']
      WHEN successful AND service = 'sts' THEN response['credentials.accessKeyId']
    END, '') AS issued
  FROM call_payloads
  WHERE timed
), issuings AS (
  SELECT DISTINCT own_key, event_time, issued FROM signed WHERE issued IS NOT NULL
), seeds AS (
  SELECT own_key, event_time FROM signed JOIN final_verdicts USING (account, principal, dt)
  WHERE verdict = 'malicious' AND own_key IS NOT NULL
), exposures(access_key_id, exposed_time) AS (
  SELECT own_key, min(event_time) FROM seeds GROUP BY own_key
  UNION
  SELECT issued, event_time FROM exposures JOIN issuings ON own_key = access_key_id AND event_time >= exposed_time
), exposed AS (
  SELECT access_key_id, min(exposed_time) AS exposed_time FROM exposures GROUP BY ALL
), steps AS (
  SELECT DISTINCT own_key, issued FROM exposed JOIN issuings ON own_key = access_key_id AND event_time >= exposed_time
), levels(hops, newest, seen) AS (
  SELECT 0, list(DISTINCT own_key), list(DISTINCT own_key) FROM seeds
  UNION ALL
  SELECT hops + 1, list(DISTINCT issued), seen || list(DISTINCT issued)
  FROM levels JOIN steps ON list_contains(newest, own_key) AND NOT list_contains(seen, issued)
  GROUP BY hops, seen
)
SELECT access_key_id, exposed_time, hops, count(own_key) AS calls, count(DISTINCT account) AS accounts,
  max(event_time) AS last_used,
  coalesce(access_key_id IN (
    SELECT request['accessKeyId'] FROM signed WHERE successful AND api = 'iam:DeleteAccessKey'
  ), false) AS deleted
FROM exposed
JOIN (SELECT hops, unnest(newest) AS access_key_id FROM levels) USING (access_key_id)
LEFT JOIN signed ON own_key = access_key_id AND event_time >= exposed_time
GROUP BY access_key_id, exposed_time, hops
