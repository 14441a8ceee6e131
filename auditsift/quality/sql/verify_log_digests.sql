SELECT object_key,
  CASE WHEN any_value(body) IS NULL THEN 'missing'
       WHEN count(digest_id) = 0 THEN 'unlisted'
       WHEN bool_and(lower(sha256) IS NOT DISTINCT FROM sha256(body)) THEN 'valid'
       ELSE 'modified' END AS status,
  sha256(any_value(body)) AS actual_sha256, count(DISTINCT digest_id) AS digest_count
FROM log_files
FULL JOIN (SELECT digest_id, unnest(entries, recursive := true) FROM log_digests) USING (object_key)
WHERE object_key IS NOT NULL
GROUP BY object_key
