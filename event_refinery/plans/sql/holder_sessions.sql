WITH gaps AS (
    SELECT *, epoch_us(occurredAt) - epoch_us(lag(occurredAt) OVER (PARTITION BY holderRef ORDER BY occurredAt))
        > 30 * 60 * 1000000 AS after_a_pause
    FROM event_history
), numbered AS (
    SELECT *, count(*) FILTER (after_a_pause) OVER (PARTITION BY holderRef ORDER BY occurredAt) AS visit
    FROM gaps
)
SELECT holderRef, min(occurredAt) AS session_start, max(occurredAt) + INTERVAL 30 MINUTE AS session_end,
    count(*) AS event_count, count(*) FILTER (eventType = 'RESERVATION_HOLD_CREATED') AS holds,
    count(*) FILTER (eventType = 'RESERVATION_CONFIRMED') AS confirmations,
    count(*) FILTER (eventType = 'RESERVATION_REJECTED') AS rejections
FROM numbered
GROUP BY holderRef, visit
HAVING session_end <= (SELECT watermark FROM event_watermark)
