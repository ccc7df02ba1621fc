SELECT holdId, creation.eventId AS created_event_id, confirmation.eventId AS confirmed_event_id,
    creation.resourceId, epoch_us(confirmation.occurredAt) - epoch_us(creation.occurredAt) AS wait_micros,
    confirmation.occurredAt <= creation.expiresAt AS on_time
FROM event_history AS creation JOIN event_history AS confirmation USING (holdId)
WHERE creation.eventType = 'RESERVATION_HOLD_CREATED' AND confirmation.eventType = 'RESERVATION_CONFIRMED'
    AND confirmation.occurredAt BETWEEN creation.occurredAt AND creation.occurredAt + INTERVAL 1 HOUR
