WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS text_number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), placed AS (
    SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), onward AS (
    SELECT *, list(word) OVER (PARTITION BY text_number ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT id::VARCHAR AS item_id, run FROM onward WHERE is_item AND place <= greatest(n_words - 13, 0)
), occurrences AS (
    SELECT id, item_id, unnest(range(place, place + width)) AS hit
    FROM (FROM onward WHERE NOT is_item) AS found
        JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON width <= len(found.run)
        JOIN windows ON windows.run = found.run[:width]
), hits AS (
    SELECT id, count(DISTINCT hit) AS hit_words, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM occurrences
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
