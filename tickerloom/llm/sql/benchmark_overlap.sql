-- The overlap of every document with the benchmark, by comparing all windows, in DuckDB.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), endings AS (
    SELECT is_item, id, place, size, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS 12 PRECEDING) AS gram
    FROM (SELECT is_item, id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place - len(item.gram), doc.place)) AS word_no
    FROM endings AS doc
    JOIN endings AS item ON doc.gram[-1] = item.gram[-1] AND doc.gram[-len(item.gram):] = item.gram
    WHERE NOT doc.is_item AND item.is_item AND len(item.gram) = least(item.size, 13)
), totals AS (
    SELECT id, count(DISTINCT word_no) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE NOT is_item
