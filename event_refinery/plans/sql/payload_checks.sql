SELECT topic, "partition", "offset", type.text AS eventType, flat.*, payload_error
FROM checked_messages
WHERE origin = 'bronze' AND head_error IS NULL AND tail_error IS NULL
