WITH counts AS (
    SELECT resourceId, time_bucket(INTERVAL 5 MINUTE, occurredAt) AS window_start, count(*) AS event_count
    FROM event_history
    GROUP BY ALL
), looks AS (
    SELECT *, window_start - to_minutes(5 * unnest(range(1, 13))) AS earlier_start FROM counts
)
SELECT looks.resourceId, looks.window_start, looks.event_count,
    avg(coalesce(earlier.event_count, 0)) AS baseline_mean,
    stddev_pop(coalesce(earlier.event_count, 0)) AS baseline_stddev,
    (looks.event_count - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM looks LEFT JOIN counts AS earlier
    ON earlier.resourceId = looks.resourceId AND earlier.window_start = earlier_start
GROUP BY 1, 2, 3
