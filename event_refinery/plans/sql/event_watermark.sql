-- Where the watermark stands once the whole event table has been streamed.
SELECT time_bucket(INTERVAL 1 MILLISECOND, max(occurredAt)) - INTERVAL 5 MINUTE AS watermark
FROM event_history
