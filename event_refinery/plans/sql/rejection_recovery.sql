SELECT refusal.eventId, refusal.resourceId, refusal.occurredAt AS rejected_at,
    hold.eventId AS recovery_event_id,
    epoch_us(hold.occurredAt) - epoch_us(refusal.occurredAt) AS wait_micros
FROM (SELECT * FROM reservation_attempts WHERE rejected) AS refusal
LEFT JOIN (SELECT * FROM reservation_attempts WHERE NOT rejected) AS hold
    ON hold.resourceId = refusal.resourceId AND hold.holderRef = refusal.holderRef
    AND hold.occurredAt > refusal.occurredAt
QUALIFY row_number() OVER (PARTITION BY refusal.eventId ORDER BY hold.occurredAt, hold.eventId) = 1
