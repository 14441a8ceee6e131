-- uses: call_facts
SELECT account, dt, hunt, rule_id, technique, eventId, event_time, eventName, principal, sourceIPAddress, assessment
FROM (
  SELECT *, CASE WHEN json_valid(requestParameters) AND request_field IS NOT NULL
                 THEN map_extract_value(try_cast(json(requestParameters)
                   AS MAP(VARCHAR, JSON)), request_field) END AS member
  FROM (SELECT *, row_number() OVER () AS call_number FROM call_facts WHERE direct) AS calls
  JOIN hunt_rules AS rules
    ON enabled
    AND (rules.service IS NULL OR rules.service = calls.service)
    AND (event_name IS NULL OR event_name = eventName)
    AND (error_code IS NULL OR error_code = errorCode)
)
WHERE request_field IS NULL
  OR (json_type(member) NOT IN ('OBJECT', 'ARRAY', 'NULL') AND contains(member ->> '$', coalesce(needle, '')))
QUALIFY row_number() OVER (PARTITION BY call_number, hunt ORDER BY priority, rule_id) = 1
