WITH deadlines AS (
    SELECT eventId, holdId, resourceId, holderRef, expiresAt + INTERVAL 5 MINUTE AS due_at
    FROM event_history
    WHERE eventType = 'RESERVATION_HOLD_CREATED' AND holdId IS NOT NULL
)
SELECT * FROM deadlines
WHERE due_at < (SELECT watermark FROM event_watermark) AND NOT EXISTS (
    SELECT 1 FROM event_history AS ending
    WHERE ending.holdId = deadlines.holdId AND ending.occurredAt <= due_at
        AND eventType IN ('RESERVATION_CONFIRMED', 'RESERVATION_RELEASED', 'RESERVATION_EXPIRED'))
