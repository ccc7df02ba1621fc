WITH spans AS (
    SELECT epoch_us(max("timestamp")) - epoch_us(min("timestamp")) AS span
    FROM (
        SELECT eventId, "timestamp" FROM strict_validation WHERE valid
        UNION ALL
        SELECT eventId, "timestamp" FROM event_history
    )
    GROUP BY eventId
)
SELECT memory_minutes, count(span) AS events,
    count(*) FILTER (span >= memory_minutes::BIGINT * 60 * 1000000) AS at_risk,
    at_risk / nullif(count(span), 0) AS at_risk_share
FROM (VALUES (1), (15), (60), (360), (1440), (10080)) AS memories(memory_minutes) LEFT JOIN spans ON true
GROUP BY memory_minutes
