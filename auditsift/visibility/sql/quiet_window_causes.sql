-- uses: trail_outages
WITH hours AS (
  SELECT account, date_trunc('hour', event_time) AS hour_start, count(*) AS events, min(delivered) AS first_delivery
  FROM call_facts WHERE timed GROUP BY ALL
), after_active AS (
  SELECT account, hour_start + INTERVAL 1 HOUR AS hour_start, events AS previous_events FROM hours WHERE events >= 5
)
SELECT account, hour_start, previous_events, coalesce(events, 0) AS late_events,
  CASE WHEN events > 0 THEN 'delivery_lag'
       WHEN EXISTS (
         SELECT 1 FROM trail_outages
         WHERE trail_outages.account = after_active.account
           AND stop_time >= after_active.hour_start - INTERVAL 1 HOUR
           AND stop_time < after_active.hour_start + INTERVAL 1 HOUR
           AND (start_time IS NULL OR start_time > after_active.hour_start)
       ) THEN 'logging_stopped'
       ELSE 'idle' END AS cause
FROM after_active LEFT JOIN hours USING (account, hour_start)
WHERE first_delivery IS NULL OR first_delivery >= hour_start + INTERVAL 1 HOUR
