WITH arrivals AS (
    SELECT occurredAt, max(occurredAt) OVER (
        ORDER BY time_bucket(INTERVAL 1 MINUTE, "timestamp")
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS frontier
    FROM event_history
)
SELECT delay_minutes, count(occurredAt) AS events,
    count(*) FILTER (occurredAt <= frontier - to_minutes(delay_minutes)) AS dropped,
    dropped / nullif(count(occurredAt), 0) AS dropped_share
FROM (VALUES (1), (5), (15), (60), (360)) AS delays(delay_minutes) LEFT JOIN arrivals ON true
GROUP BY delay_minutes
