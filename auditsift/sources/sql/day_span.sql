-- The first and the latest real folder day.
-- uses: call_facts
SELECT min(day) AS first_day, max(day) AS latest_day FROM call_facts
