SELECT topic, "partition", "offset", key, resource.uuid AS resourceId, key_error
FROM checked_messages
WHERE origin = 'bronze' AND resource.uuid IS NOT NULL
