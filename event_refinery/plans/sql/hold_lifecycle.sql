WITH holds AS (
    SELECT holdId, count(*) AS event_count,
        first(e ORDER BY occurredAt, eventId) AS earliest,
        first(e ORDER BY occurredAt, eventId) FILTER (eventType = 'RESERVATION_HOLD_CREATED') AS creation,
        first(e ORDER BY occurredAt, eventId) FILTER (
            eventType IN ('RESERVATION_CONFIRMED', 'RESERVATION_RELEASED', 'RESERVATION_EXPIRED')) AS ending
    FROM event_history AS e
    WHERE holdId IS NOT NULL
    GROUP BY holdId
)
SELECT holdId, coalesce(creation.resourceId, earliest.resourceId) AS resourceId,
    coalesce(creation.holderRef, earliest.holderRef) AS holderRef,
    creation.occurredAt AS created_at, creation.expiresAt AS expires_at, ending.occurredAt AS ended_at,
    coalesce(lower(replace(ending.eventType, 'RESERVATION_', '')), 'open') AS status, event_count
FROM holds
