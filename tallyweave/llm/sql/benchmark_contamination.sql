WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT kind, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), ahead AS (
    SELECT kind, id, n, place, list(word) OVER (
        PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed WHERE kind = 'document'
), item_windows AS (
    SELECT id, width, words[place:place + width - 1] AS phrase
    FROM (SELECT *, least(len(words), 10) AS width, unnest(range(1, len(words) - width + 2)) AS place
          FROM split WHERE kind = 'item' AND len(words) > 0)
), document_windows AS (
    SELECT id, place, words[1:width] AS phrase
    FROM ahead, (SELECT DISTINCT width FROM item_windows) WHERE place + width <= n
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM document_windows d JOIN item_windows i USING (phrase)
), found AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE kind = 'document'
