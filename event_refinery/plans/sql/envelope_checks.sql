SELECT topic, "partition", "offset", coalesce(head_error, tail_error) AS envelope_error
FROM checked_messages
WHERE origin = 'bronze'
