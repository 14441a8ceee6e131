WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text, string_split(coalesce(text, ''), chr(10)) AS lines,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
        range(3) AS steps(step)
    GROUP BY doc_id
), duplicate_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(lines) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, source, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeated USING (doc_id) LEFT JOIN duplicate_lines USING (doc_id)
), judged AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed OR 100 * n_symbols > 25 * n_words OR 100 * n_dup_lines > 70 * n_lines AS failed
    FROM measured
), hosts AS (
    SELECT source, count(*) AS size, avg(failed::INTEGER) AS rate FROM judged WHERE source IS NOT NULL GROUP BY source
), moments AS (
    SELECT avg(rate) AS mean, var_samp(rate) AS spread, avg(1 / size) AS noise FROM hosts
), beta AS (
    SELECT mean, 1 / least(0.5, greatest(1e-6,
        CASE WHEN spread > 0 AND noise < 1 THEN (spread / (mean * (1 - mean)) - noise) / (1 - noise) ELSE 0 END
    )) - 1 AS strength
    FROM moments
), verdicts AS (
    SELECT source, (rate * size + mean * strength) / (size + strength) AS host_rate,
        host_rate - 2 * sqrt(greatest(host_rate * (1 - host_rate), 0) / (size + strength + 1)) > greatest(0.5, mean)
            AS blocked
    FROM hosts, beta
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT failed AND NOT coalesce(blocked, false) AS kept, host_rate, coalesce(blocked, false) AS host_blocked
FROM judged LEFT JOIN verdicts USING (source)
