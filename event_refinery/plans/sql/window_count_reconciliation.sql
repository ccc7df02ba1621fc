WITH placed AS (
    SELECT 'basic' AS path, eventId, eventType, occurredAt FROM basic_validation WHERE valid
    UNION ALL
    SELECT 'curated', eventId, eventType, occurredAt FROM first_valid_publications
)
SELECT time_bucket(INTERVAL 5 MINUTE, occurredAt) AS window_start, eventType AS event_type,
    count(DISTINCT eventId) FILTER (path = 'basic') AS basic_events,
    count(*) FILTER (path = 'curated') AS curated_events,
    basic_events - curated_events AS difference
FROM placed
GROUP BY 1, 2
