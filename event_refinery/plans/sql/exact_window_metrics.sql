-- The batch window metrics, with the true number of users in place of the estimate.
SELECT time_bucket(INTERVAL 5 MINUTE, occurredAt) AS window_start,
    time_bucket(INTERVAL 5 MINUTE, occurredAt) + INTERVAL 5 MINUTE AS window_end,
    eventType AS event_type,
    count(*) AS event_count, count(DISTINCT holderRef) AS distinct_users
FROM (
    SELECT * FROM basic_validation
    WHERE valid
    QUALIFY row_number() OVER (
        PARTITION BY eventId ORDER BY "timestamp" NULLS FIRST, topic, "partition", "offset") = 1
)
GROUP BY 1, 2, 3
