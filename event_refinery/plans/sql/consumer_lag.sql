WITH landed AS (
    SELECT "partition", max("offset") AS landed_offset
    FROM bronze_records
    WHERE topic = 'reservation.events.v1'
    GROUP BY ALL
), held AS (
    SELECT *, "offset" > coalesce(landed_offset, "offset" - 1) AS pending
    FROM (SELECT * FROM topic_records WHERE topic = 'reservation.events.v1')
    FULL JOIN landed USING ("partition")
)
SELECT "partition", landed_offset, max("offset") AS end_offset,
    count(*) FILTER (pending) AS pending_records,
    coalesce(sum(octet_length(value)) FILTER (pending), 0)::BIGINT AS pending_bytes,
    min("timestamp") FILTER (pending) AS oldest_pending
FROM held
GROUP BY ALL
