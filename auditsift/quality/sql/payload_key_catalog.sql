-- uses: call_facts
SELECT api, member.key AS member_name,
  CASE WHEN member.type = 'VARCHAR' THEN 'string'
       WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
       ELSE lower(member.type) END AS json_type,
  count(*) AS calls, min(dt) AS first_dt, max(dt) AS last_dt
FROM call_facts, json_each(if(json_valid(requestParameters), requestParameters, '{}')) AS member
WHERE api IS NOT NULL AND regexp_matches(requestParameters, '^\s*\{')
GROUP BY ALL
