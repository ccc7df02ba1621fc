WITH rejected AS (
    SELECT DISTINCT s.key, value, s.topic, s."partition", s."offset", s."timestamp", s.eventId,
        concat_ws(':', s.topic, s."partition", s."offset") AS quarantine_key,
        coalesce(validation_error, 'conflicting_event_id') AS quarantine_reason
    FROM strict_validation AS s LEFT JOIN curated_events AS kept USING (eventId)
    WHERE NOT valid OR s.canonical_json <> kept.canonical_json
)
SELECT * FROM quarantine_history
UNION ALL
SELECT * FROM rejected ANTI JOIN quarantine_history USING (quarantine_key)
