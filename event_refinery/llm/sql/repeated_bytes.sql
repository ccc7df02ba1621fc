-- A byte is written as two hexadecimal digits, since a window may begin or end within a character.
WITH bytes AS (
    SELECT doc_id, generate_subscripts(digits, 1) AS place, unnest(digits) AS byte
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS digits FROM documents)
), windows AS (
    SELECT doc_id, place, byte, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS content
    FROM bytes
), judged AS (
    SELECT doc_id, place, byte, length(content) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeated
    FROM windows
), covered AS (
    SELECT doc_id, place, byte, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
), spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
