-- uses: findings, day_span
SELECT * FROM findings WHERE dt = (SELECT strftime(latest_day, '%Y/%m/%d') FROM day_span)
