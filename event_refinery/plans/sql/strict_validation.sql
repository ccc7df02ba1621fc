SELECT * EXCLUDE (origin, message, stored_id, quarantine_key, quarantine_reason, claimed_id)
FROM validated_messages
WHERE origin = 'bronze'
