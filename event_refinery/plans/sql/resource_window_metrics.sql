SELECT time_bucket(INTERVAL 5 MINUTE, occurredAt) AS window_start,
    time_bucket(INTERVAL 5 MINUTE, occurredAt) + INTERVAL 5 MINUTE AS window_end,
    resourceId, eventType AS event_type,
    count(*) AS event_count, count(DISTINCT holderRef) AS distinct_users
FROM event_history
WHERE window_end <= (SELECT watermark FROM event_watermark)
GROUP BY 1, 2, 3, 4
