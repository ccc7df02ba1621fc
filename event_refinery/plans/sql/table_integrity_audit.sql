WITH findings AS (
    SELECT 'events' AS table_name, eventId AS row_key, 'repeated_key' AS problem
    FROM event_history GROUP BY ALL HAVING count(*) > 1
    UNION
    SELECT 'events', s.eventId, 'columns_differ_from_content'
    FROM event_history AS s JOIN validated_messages AS v ON v.stored_id = s.eventId AND v.value = s.canonical_json
    WHERE valid AND (s.eventId, s.eventType, s.eventVersion, s.occurredAt, s.resourceId, s.holderRef, s.holdId,
            s.expiresAt, s.scheduledExpiresAt, s.reason, s.requestedUnits, s.availableUnits)
        IS DISTINCT FROM (v.eventId, v.eventType, v.eventVersion, v.occurredAt, v.resourceId, v.holderRef, v.holdId,
            v.expiresAt, v.scheduledExpiresAt, v.reason, v.requestedUnits, v.availableUnits)
    UNION
    SELECT 'quarantine', quarantine_key, 'repeated_key'
    FROM quarantine_history GROUP BY ALL HAVING count(*) > 1
    UNION
    SELECT 'quarantine', quarantine_key, 'key_differs_from_position'
    FROM quarantine_history WHERE quarantine_key <> concat_ws(':', topic, "partition", "offset")
    UNION
    SELECT 'quarantine', quarantine_key, 'conflict_without_event'
    FROM quarantine_history ANTI JOIN event_history USING (eventId)
    WHERE quarantine_reason = 'conflicting_event_id'
)
SELECT table_name, problem, count(row_key) AS affected_keys, min(row_key) AS first_key
FROM (VALUES
    ('events', 'repeated_key'),
    ('events', 'columns_differ_from_content'),
    ('quarantine', 'repeated_key'),
    ('quarantine', 'key_differs_from_position'),
    ('quarantine', 'conflict_without_event')
) AS checks(table_name, problem)
LEFT JOIN findings USING (table_name, problem)
GROUP BY ALL
