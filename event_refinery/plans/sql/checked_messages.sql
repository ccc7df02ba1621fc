-- Each message with its contract fields side by side, and its first error in each group of rules.
WITH fields AS (
    SELECT message,
        any_value(f) FILTER (scope = 'record') AS record_key,
        any_value(f) FILTER (scope = 'envelope' AND name = 'eventId') AS id,
        any_value(f) FILTER (scope = 'envelope' AND name = 'eventType') AS type,
        any_value(f) FILTER (scope = 'envelope' AND name = 'eventVersion') AS version,
        any_value(f) FILTER (scope = 'envelope' AND name = 'occurredAt') AS occurred,
        any_value(f) FILTER (scope = 'envelope' AND name = 'resourceId') AS resource,
        any_value(f) FILTER (scope = 'envelope' AND name = 'holderRef') AS holder,
        any_value(f) FILTER (scope = 'envelope' AND name = 'payload') AS payload,
        any_value(f) FILTER (scope = 'payload' AND name = 'holdId') AS hold,
        any_value(f) FILTER (scope = 'payload' AND name = 'expiresAt') AS expires,
        any_value(f) FILTER (scope = 'payload' AND name = 'scheduledExpiresAt') AS scheduled,
        any_value(f) FILTER (scope = 'payload' AND name = 'reason') AS why,
        any_value(f) FILTER (scope = 'payload' AND name = 'requestedUnits') AS requested,
        any_value(f) FILTER (scope = 'payload' AND name = 'availableUnits') AS available
    FROM field_readings AS f
    GROUP BY message
)
SELECT *,
    CASE
        WHEN value IS NULL THEN 'invalid_raw_value_type'
        WHEN document IS NULL THEN 'invalid_json'
        WHEN json_type(document) <> 'OBJECT' THEN 'json_not_object'
        WHEN id.kind IS NULL THEN 'missing_event_id'
        WHEN id.kind <> 'string' THEN 'invalid_event_id_type'
        WHEN id.uuid IS NULL THEN 'invalid_event_id'
        WHEN type.kind IS NULL THEN 'missing_event_type'
        WHEN type.kind <> 'string' THEN 'invalid_event_type_type'
        WHEN NOT regexp_full_match(type.text, 'RESERVATION_(HOLD_CREATED|CONFIRMED|RELEASED|EXPIRED|REJECTED)')
            THEN 'unsupported_event_type'
        WHEN version.kind IS NULL THEN 'missing_event_version'
        WHEN version.kind <> 'integer' THEN 'invalid_event_version_type'
        WHEN version.text <> '1' THEN 'unsupported_event_version'
        WHEN occurred.kind IS NULL THEN 'missing_occurred_at'
        WHEN occurred.instant IS NULL THEN printf(occurred.instant_error, 'occurred_at')
        WHEN resource.kind IS NULL THEN 'missing_resource_id'
        WHEN resource.kind <> 'string' THEN 'invalid_resource_id_type'
        WHEN resource.uuid IS NULL THEN 'invalid_resource_id'
    END AS head_error,
    CASE WHEN record_key.uuid IS DISTINCT FROM resource.uuid THEN 'resource_key_mismatch' END AS key_error,
    -- The quarantine is judged as a redrive does, with an hour of tolerance.
    CASE
        WHEN "timestamp" IS NULL THEN 'missing_kafka_timestamp'
        WHEN (epoch_us(occurred.instant) - epoch_us("timestamp"))::HUGEINT * 1000 + occurred.extra_nanos
            > if(origin = 'quarantine', 3600, 300) * 1000000000::HUGEINT
            THEN 'occurred_at_after_kafka_timestamp'
    END AS clock_error,
    CASE
        WHEN holder.kind IS NULL THEN 'missing_holder_ref'
        WHEN holder.kind <> 'string' THEN 'invalid_holder_ref_type'
        WHEN regexp_full_match(holder.text, '[\pZ\x09-\x0d\x1c-\x1f\x85]*') THEN 'empty_holder_ref'
        WHEN payload.kind IS NULL THEN 'missing_payload'
        WHEN payload.kind <> 'object' THEN 'invalid_payload_type'
    END AS tail_error,
    CASE WHEN type.text = 'RESERVATION_REJECTED' THEN CASE
        WHEN why.text IS DISTINCT FROM 'INSUFFICIENT_AVAILABILITY' THEN 'invalid_rejection_reason'
        WHEN requested.kind IS NULL THEN 'missing_requested_units'
        WHEN requested.kind <> 'integer' THEN 'invalid_requested_units_type'
        WHEN requested.text <> '1' THEN 'invalid_requested_units'
        WHEN available.kind IS NULL THEN 'missing_available_units'
        WHEN available.kind <> 'integer' THEN 'invalid_available_units_type'
        WHEN try_cast(available.text AS INT) IS NULL THEN 'available_units_out_of_range'
        WHEN try_cast(available.text AS INT) > 0 THEN 'invalid_available_units'
    END
        WHEN coalesce(hold.kind, 'null') = 'null' THEN 'missing_holdId'
        WHEN hold.kind <> 'string' THEN 'invalid_holdId_type'
        WHEN hold.uuid IS NULL THEN 'invalid_holdId'
        WHEN type.text = 'RESERVATION_HOLD_CREATED'
            THEN printf(if(expires.kind IS NULL, 'missing_%s', expires.instant_error), 'expires_at')
        WHEN type.text = 'RESERVATION_EXPIRED'
            THEN printf(if(scheduled.kind IS NULL, 'missing_%s', scheduled.instant_error), 'scheduled_expires_at')
    END AS payload_error,
    CASE WHEN payload_error IS NULL THEN {
        'holdId': CASE WHEN type.text <> 'RESERVATION_REJECTED' THEN hold.uuid END,
        'expiresAt': CASE WHEN type.text = 'RESERVATION_HOLD_CREATED' THEN expires.instant END,
        'scheduledExpiresAt': CASE WHEN type.text = 'RESERVATION_EXPIRED' THEN scheduled.instant END,
        'reason': CASE WHEN type.text = 'RESERVATION_REJECTED' THEN why.text END,
        'requestedUnits': CASE WHEN type.text = 'RESERVATION_REJECTED' THEN try_cast(requested.text AS BIGINT) END,
        'availableUnits': CASE WHEN type.text = 'RESERVATION_REJECTED' THEN try_cast(available.text AS BIGINT) END
    } END AS flat
FROM raw_messages JOIN fields USING (message)
