WITH texts AS (
    SELECT 'document' AS kind, CAST(doc_id AS VARCHAR) AS id, text FROM documents
    UNION ALL
    SELECT 'item', CAST(item_id AS VARCHAR), text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, width, words[place : place + width - 1] AS phrase
    FROM (
        SELECT id, words, least(13, len(words)) AS width, unnest(range(1, greatest(len(words) - 11, 2))) AS place
        FROM split WHERE kind = 'item' AND len(words) > 0
    )
), document_windows AS (
    SELECT id, width, place, words[place : place + width - 1] AS phrase
    FROM (
        SELECT id, words, width, unnest(range(1, len(words) - width + 2)) AS place
        FROM split, (SELECT DISTINCT width FROM item_windows)
        WHERE kind = 'document'
    )
), hit_words AS (
    SELECT id, item_id, unnest(range(place, place + width)) AS word
    FROM document_windows JOIN item_windows USING (width, phrase)
), findings AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY id
)
SELECT CAST(id AS BIGINT) AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN findings USING (id)
WHERE kind = 'document'
