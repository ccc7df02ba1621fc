SELECT topic, "partition", "offset", record_key.uuid AS key_uuid, id.uuid AS event_uuid,
    resource.uuid AS resource_uuid, hold.uuid AS hold_uuid
FROM checked_messages
WHERE origin = 'bronze'
