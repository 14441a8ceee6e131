-- uses: call_facts, day_span
WITH silent AS (
  SELECT account, environment, day, day - (row_number() OVER (PARTITION BY account ORDER BY day))::INTEGER AS run
  FROM (
    SELECT * FROM org_accounts,
      (SELECT unnest(generate_series(first_day, latest_day, INTERVAL 1 DAY))::DATE AS day FROM day_span)
  )
  ANTI JOIN call_facts USING (account, day)
)
SELECT account, strftime(min(day), '%Y/%m/%d') AS first_dt, strftime(max(day), '%Y/%m/%d') AS last_dt,
  count(*) AS silent_days, environment, count(*) = (SELECT latest_day - first_day + 1 FROM day_span) AS never_logged
FROM silent
GROUP BY account, environment, run
