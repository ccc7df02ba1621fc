WITH numbered AS (
    SELECT *, count(*) FILTER (NOT rejected) OVER timeline AS holds_so_far,
        lead(occurredAt) OVER timeline AS next_at
    FROM reservation_attempts
    WINDOW timeline AS (PARTITION BY resourceId ORDER BY occurredAt, eventId)
)
SELECT resourceId, first(eventId ORDER BY occurredAt, eventId) AS first_event_id,
    min(occurredAt) AS started_at, max(occurredAt) AS last_rejected_at,
    count(*) AS rejections, count(DISTINCT holderRef) AS holders,
    last(next_at ORDER BY occurredAt, eventId) AS reopened_at
FROM numbered
WHERE rejected
GROUP BY resourceId, holds_so_far
