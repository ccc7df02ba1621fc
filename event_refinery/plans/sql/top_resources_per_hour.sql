WITH counts AS (
    SELECT time_bucket(INTERVAL 1 HOUR, occurredAt) AS hour_start, resourceId, count(*) AS attempts
    FROM reservation_attempts
    GROUP BY ALL
)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY attempts DESC, resourceId))::INT AS demand_rank,
    resourceId, attempts, attempts / sum(attempts) OVER (PARTITION BY hour_start) AS share_of_hour
FROM counts
QUALIFY demand_rank <= 10
