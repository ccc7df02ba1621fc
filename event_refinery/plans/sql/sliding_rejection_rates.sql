WITH placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, occurredAt) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM reservation_attempts
)
SELECT resourceId, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
    count(*) AS attempts, count(*) FILTER (rejected) AS rejections, rejections / attempts AS rejection_rate
FROM placed
WHERE window_end <= (SELECT max(occurredAt) - INTERVAL 5 MINUTE FROM reservation_attempts)
GROUP BY 1, 2, 3
