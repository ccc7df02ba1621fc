SELECT topic, "partition", "offset", field, instant, extra_nanos, canonical_text,
    printf(instant_error, field) AS error
FROM field_readings
JOIN raw_messages USING (message)
JOIN (VALUES
    ('envelope', 'occurredAt', 'occurred_at'),
    ('payload', 'expiresAt', 'expires_at'),
    ('payload', 'scheduledExpiresAt', 'scheduled_expires_at')
) AS labels(scope, name, field) USING (scope, name)
WHERE origin = 'bronze'
