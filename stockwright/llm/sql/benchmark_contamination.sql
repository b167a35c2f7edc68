WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
item_windows AS (
    SELECT item_id, least(len(words), 13) AS size, words[start : start + 12] AS passage
    FROM texts, unnest(range(1, greatest(len(words) - 11, 2))) starts(start)
    WHERE item_id IS NOT NULL AND len(words) > 0
),
stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start, words[start : start + size - 1] AS passage
    FROM texts, (SELECT DISTINCT size FROM item_windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM stretches JOIN item_windows USING (passage), unnest(range(size)) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, ifnull(hits.n_hit, 0) AS n_hit, ifnull(len(items), 0) AS n_items,
       sha256(ifnull(array_to_string(items, ','), '')) AS items_sha256,
       ifnull(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
