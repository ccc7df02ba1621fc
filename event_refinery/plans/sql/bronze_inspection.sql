SELECT topic, "partition", "offset", key, eventId AS event_id, value
FROM basic_validation
ORDER BY "partition", "offset"
