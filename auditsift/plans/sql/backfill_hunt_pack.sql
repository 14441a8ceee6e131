-- uses: findings
SELECT * FROM findings
