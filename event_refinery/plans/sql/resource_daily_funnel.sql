WITH outcomes AS (
    SELECT resourceId, created_at AS asked_at, status FROM hold_lifecycle WHERE created_at IS NOT NULL
    UNION ALL
    SELECT resourceId, occurredAt, NULL FROM event_history WHERE eventType = 'RESERVATION_REJECTED'
)
SELECT resourceId, (asked_at AT TIME ZONE 'UTC')::DATE AS day,
    count(status) AS holds, count(*) - count(status) AS rejections,
    count(*) FILTER (status = 'confirmed') AS confirmed, count(*) FILTER (status = 'released') AS released,
    count(*) FILTER (status = 'expired') AS expired, count(*) FILTER (status = 'open') AS still_open,
    confirmed / nullif(holds, 0) AS confirmation_rate, rejections / count(*) AS rejection_rate
FROM outcomes
GROUP BY 1, 2
