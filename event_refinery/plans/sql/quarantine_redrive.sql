SELECT quarantine_key, again.eventId, CASE
    WHEN NOT valid THEN 'invalid'
    WHEN stored.eventId IS NULL AND row_number() OVER copies = 1 THEN 'accepted'
    WHEN again.canonical_json = coalesce(stored.canonical_json, first_value(again.canonical_json) OVER copies)
        THEN 'duplicate'
    ELSE 'conflict'
END AS outcome
FROM validated_messages AS again
LEFT JOIN (SELECT eventId, canonical_json FROM event_history) AS stored ON again.eventId = stored.eventId
WHERE origin = 'quarantine'
WINDOW copies AS (
    PARTITION BY again.eventId ORDER BY "timestamp", topic, "partition", "offset", quarantine_key)
