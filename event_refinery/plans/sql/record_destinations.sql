WITH ranked AS (
    SELECT *, CASE
        WHEN NOT valid OR canonical_json <> first_value(canonical_json) OVER copies THEN 'quarantine'
        WHEN row_number() OVER copies = 1 THEN 'events'
        ELSE 'dropped'
    END AS destination
    FROM validated_messages
    WHERE origin = 'broker'
    WINDOW copies AS (PARTITION BY eventId ORDER BY "timestamp", topic, "partition", "offset")
)
SELECT topic, "partition", "offset", destination,
    CASE WHEN destination <> 'dropped' THEN eventId END AS eventId,
    CASE WHEN destination = 'quarantine' THEN coalesce(validation_error, 'conflicting_event_id') END
        AS quarantine_reason
FROM ranked
