-- uses: trail_outages
SELECT account, trail_name, stop_time, stop_time + INTERVAL 900 SECOND AS deadline
FROM trail_outages
WHERE start_time IS NULL OR start_time > deadline
