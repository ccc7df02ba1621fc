WITH conflicts AS (
    SELECT DISTINCT s.topic, s."partition", s."offset", eventId,
        kept.canonical_json AS kept, s.canonical_json AS offered
    FROM strict_validation AS s JOIN curated_events AS kept USING (eventId)
    WHERE s.canonical_json <> kept.canonical_json
), leaves AS (
    SELECT topic, "partition", "offset", eventId, side, node.fullkey[3:] AS field, node.value ->> '$' AS text
    FROM (UNPIVOT conflicts ON kept, offered INTO NAME side VALUE document),
        json_tree(CASE WHEN json_valid(document) AND ltrim(document) LIKE '{%' THEN document END) AS node
    WHERE node.path IN ('$', '$.payload') AND node.fullkey <> '$'
        AND (node.fullkey, node.type) <> ('$.payload', 'OBJECT')
)
SELECT topic, "partition", "offset", eventId, field,
    max(text) FILTER (side = 'kept') AS kept_value,
    max(text) FILTER (side = 'offered') AS offered_value
FROM leaves
GROUP BY ALL
HAVING kept_value IS DISTINCT FROM offered_value
