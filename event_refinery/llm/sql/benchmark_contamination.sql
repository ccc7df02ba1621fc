WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width, unnest([
        array_to_string(words[place:place + 9], ' ') FOR place IN generate_series(1, greatest(len(words) - 9, 1))
    ]) AS phrase
    FROM worded
    WHERE item_id IS NOT NULL AND len(words) > 0
), document_words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded WHERE doc_id IS NOT NULL
), continuations AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM document_words
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM (
        SELECT doc_id, place, array_to_string(words[1:width], ' ') AS phrase
        FROM continuations JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
    ) JOIN item_windows USING (phrase)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    item_ids IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
