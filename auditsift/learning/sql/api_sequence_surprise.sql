-- uses: call_facts, day_span
WITH steps AS (
  SELECT *, lead(api) OVER (PARTITION BY account, principal, dt ORDER BY event_time, api) AS next_api
  FROM (
    SELECT DISTINCT account, principal, dt, day > latest_day - 7 AS recent, event_time, api
    FROM call_facts, day_span
    WHERE strictly_direct AND timed AND principal IS NOT NULL AND api IS NOT NULL
  )
), scored AS (
  SELECT account, principal, dt,
    ln((coalesce(leaving, 0) + (SELECT count(DISTINCT api) + 1 FROM steps WHERE NOT recent)) / (coalesce(taken, 0) + 1))
      AS surprise
  FROM steps
  LEFT JOIN (SELECT api, next_api, count(*) AS taken FROM steps WHERE NOT recent GROUP BY ALL) USING (api, next_api)
  LEFT JOIN (SELECT api, count(next_api) AS leaving FROM steps WHERE NOT recent GROUP BY ALL) USING (api)
  WHERE recent AND next_api IS NOT NULL
)
SELECT account, principal, dt, count(*) AS transitions, avg(surprise) AS mean_surprise, max(surprise) AS max_surprise
FROM scored
GROUP BY ALL
