-- uses: call_facts
SELECT account, principal, sourceIPAddress, api, len(gaps) AS gap_count, gaps[(gap_count + 1) // 2] AS period_seconds,
  len([gap FOR gap IN gaps IF abs(gap - gaps[(len(gaps) + 1) // 2]) * 10 <= gaps[(len(gaps) + 1) // 2]])
    AS regular_gaps,
  first_time, last_time
FROM (
  SELECT account, principal, sourceIPAddress, api, list(gap ORDER BY gap) FILTER (gap IS NOT NULL) AS gaps,
    min(event_time) AS first_time, max(event_time) AS last_time
  FROM (
    SELECT *, (epoch_us(event_time) - epoch_us(lag(event_time) OVER series)) // 1000000 AS gap
    FROM (
      SELECT DISTINCT account, principal, sourceIPAddress, api, event_time
      FROM call_facts WHERE timed AND principal IS NOT NULL AND api IS NOT NULL
    )
    WINDOW series AS (PARTITION BY account, principal, sourceIPAddress, api ORDER BY event_time)
  )
  GROUP BY ALL
)
WHERE gap_count >= 8 AND period_seconds >= 10 AND regular_gaps * 10 >= gap_count * 7
