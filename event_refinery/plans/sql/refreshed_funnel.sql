WITH holds AS (
    SELECT first(e ORDER BY occurredAt, eventId) FILTER (eventType = 'RESERVATION_HOLD_CREATED') AS creation,
        first(eventType ORDER BY occurredAt, eventId) FILTER (
            eventType IN ('RESERVATION_CONFIRMED', 'RESERVATION_RELEASED', 'RESERVATION_EXPIRED')) AS ending
    FROM curated_events AS e
    WHERE holdId IS NOT NULL
    GROUP BY holdId
), outcomes AS (
    SELECT creation.resourceId, creation.occurredAt, coalesce(ending, 'open') AS status
    FROM holds WHERE creation IS NOT NULL
    UNION ALL
    SELECT resourceId, occurredAt, NULL FROM curated_events WHERE eventType = 'RESERVATION_REJECTED'
), days AS (
    SELECT resourceId, (occurredAt AT TIME ZONE 'UTC')::DATE AS day,
        count(status) AS holds, count(*) - count(status) AS rejections,
        count(*) FILTER (status = 'RESERVATION_CONFIRMED') AS confirmed,
        count(*) FILTER (status = 'RESERVATION_RELEASED') AS released,
        count(*) FILTER (status = 'RESERVATION_EXPIRED') AS expired,
        count(*) FILTER (status = 'open') AS still_open,
        confirmed / nullif(holds, 0) AS confirmation_rate, rejections / count(*) AS rejection_rate
    FROM outcomes
    GROUP BY 1, 2
)
SELECT now.*, CASE
    WHEN was.day IS NULL THEN 'inserted'
    WHEN [now.holds, now.rejections, now.confirmed, now.released, now.expired, now.still_open]
        = [was.holds, was.rejections, was.confirmed, was.released, was.expired, was.still_open] THEN 'unchanged'
    ELSE 'updated'
END AS change
FROM days AS now LEFT JOIN resource_daily_funnel AS was ON now.resourceId = was.resourceId AND now.day = was.day
