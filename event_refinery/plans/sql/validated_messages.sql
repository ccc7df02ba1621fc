-- Each message with its first error, or else with its event.
WITH judged AS (
    SELECT *, coalesce(head_error, key_error, clock_error, tail_error, payload_error) AS validation_error
    FROM checked_messages
), sound AS (
    SELECT message, id.uuid AS eventId, type.text AS eventType, 1 AS eventVersion,
        occurred.instant AS occurredAt, resource.uuid AS resourceId, holder.text AS holderRef, flat.*,
        printf(
            '{"eventId":"%s","eventType":"%s","eventVersion":1,"holderRef":%s,"occurredAt":"%s",'
                || '"payload":{%s},"resourceId":"%s"}',
            id.uuid,
            type.text,
            array_to_string(list_transform(
                regexp_extract_all(to_json(holder.text)::VARCHAR, '\\u....|\\.|[^\\]+'),
                lambda piece: if(starts_with(piece, '\u'), lower(piece), piece)), ''),
            occurred.canonical_text,
            CASE type.text
                WHEN 'RESERVATION_HOLD_CREATED'
                    THEN printf('"expiresAt":"%s","holdId":"%s"', expires.canonical_text, hold.uuid)
                WHEN 'RESERVATION_EXPIRED'
                    THEN printf('"holdId":"%s","scheduledExpiresAt":"%s"', hold.uuid, scheduled.canonical_text)
                WHEN 'RESERVATION_REJECTED'
                    THEN printf('"availableUnits":%d,"reason":"%s","requestedUnits":1', flat.availableUnits, why.text)
                ELSE printf('"holdId":"%s"', hold.uuid)
            END,
            resource.uuid
        ) AS canonical_json
    FROM judged
    WHERE validation_error IS NULL
)
SELECT origin, message, stored_id, quarantine_key, quarantine_reason, id.uuid AS claimed_id,
    key, value, topic, "partition", "offset", "timestamp", sound.* EXCLUDE (message),
    validation_error IS NULL AS valid, validation_error
FROM judged LEFT JOIN sound USING (message)
