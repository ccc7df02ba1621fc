SELECT eventId, resourceId, holderRef, occurredAt, eventType = 'RESERVATION_REJECTED' AS rejected
FROM event_history
WHERE eventType IN ('RESERVATION_HOLD_CREATED', 'RESERVATION_REJECTED')
