SELECT stored_id AS eventId, coalesce(validation_error, 'not_canonical') AS problem,
    value AS stored_json, canonical_json AS expected_json
FROM validated_messages
WHERE origin = 'history' AND value IS DISTINCT FROM canonical_json
