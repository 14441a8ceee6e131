-- uses: call_facts
WITH items AS (
  SELECT DISTINCT dense_rank() OVER (ORDER BY account, principal, bucket_start) AS basket, api
  FROM call_facts
  WHERE strictly_direct AND timed AND principal IS NOT NULL AND api IS NOT NULL
), shared AS (
  SELECT *, max(basket) OVER () AS baskets, count(*) OVER (PARTITION BY api) / baskets AS share FROM items
), sets AS (
  SELECT [a.api, b.api] AS apis, a.share * b.share AS expected, a.baskets
  FROM shared AS a JOIN shared AS b ON a.basket = b.basket AND a.api < b.api
  UNION ALL
  SELECT [a.api, b.api, c.api], a.share * b.share * c.share, a.baskets
  FROM shared AS a
  JOIN shared AS b ON a.basket = b.basket AND a.api < b.api
  JOIN shared AS c ON a.basket = c.basket AND b.api < c.api
)
SELECT array_to_string(apis, ', ') AS api_set, len(apis)::INTEGER AS set_size, count(*) AS basket_count,
  count(*) / baskets / expected AS lift
FROM sets
GROUP BY apis, expected, baskets
HAVING count(*) >= 3 AND count(*) * 100 >= baskets
