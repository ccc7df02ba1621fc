SELECT time_bucket(INTERVAL 5 MINUTE, occurredAt) AS window_start, eventType AS event_type,
    count(*) AS event_count,
    count(*) FILTER (eventId NOT IN (SELECT eventId FROM event_history)) AS added_events
FROM curated_events
GROUP BY 1, 2
