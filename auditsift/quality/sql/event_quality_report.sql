-- uses: call_facts
SELECT dt, region, count(*) AS event_count,
  count(*) FILTER (eventId IS NULL) AS no_event_id,
  count(eventId) - count(DISTINCT eventId) AS repeated_ids,
  count(*) FILTER (NOT timed) AS bad_time,
  count(*) FILTER (strftime(event_time, '%Y/%m/%d') <> dt) AS other_day,
  count(*) FILTER (event_time > delivered) AS ahead_of_delivery,
  count(*) FILTER (userIdentity.type IS NULL) AS no_identity_type,
  count(*) FILTER (readOnly IS NULL OR readOnly NOT IN ('true', 'false')) AS odd_read_only,
  count(*) FILTER (NOT json_valid(requestParameters)) AS broken_request
FROM call_facts
GROUP BY dt, region
