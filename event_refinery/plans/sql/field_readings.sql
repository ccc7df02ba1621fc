-- Each field and each record key, read as a UUID and as a UTC instant.
WITH texts AS (
    SELECT * FROM message_fields
    UNION ALL
    SELECT message, 'record', 'key', key, 'string' FROM raw_messages
), parts AS (
    SELECT *,
        replace(trim(replace(replace(text, 'urn:', ''), 'uuid:', ''), '{}'), '-', '') AS digits,
        regexp_extract(text, '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d{1,9}))?(Z|[+-]\d\d:\d\d)?$',
            ['seconds', 'fraction', 'zone']) AS shape
    FROM texts
), measured AS (
    SELECT *,
        CASE WHEN text NOT LIKE '0000%' THEN try_strptime(shape.seconds, '%Y-%m-%dT%H:%M:%S') END AS whole,
        rpad(coalesce(shape.fraction, ''), 9, '0')::BIGINT AS nanos,
        coalesce(try_cast(shape.zone[2:3] AS INT) * 60 + try_cast(shape.zone[5:6] AS INT), 0) AS minutes
    FROM parts
), judged AS (
    SELECT *, CASE
        WHEN kind <> 'string' THEN 'invalid_%s_type'
        WHEN shape.seconds <> '' AND coalesce(shape.zone, '') = '' THEN '%s_not_utc'
        WHEN whole IS NULL OR minutes >= 24 * 60 THEN 'invalid_%s'
        WHEN minutes <> 0 THEN '%s_not_utc'
    END AS instant_error
    FROM measured
)
SELECT message, scope, name, kind, text, instant_error,
    CASE WHEN kind = 'string' AND regexp_full_match(digits, '[0-9a-fA-F]{32}')
        THEN digits::UUID::VARCHAR END AS uuid,
    CASE WHEN instant_error IS NULL THEN make_timestamptz(epoch_us(whole) + nanos // 1000) END AS instant,
    CASE WHEN instant_error IS NULL THEN (nanos % 1000)::INT END AS extra_nanos,
    CASE WHEN instant_error IS NULL THEN shape.seconds || CASE
        WHEN nanos = 0 THEN ''
        WHEN nanos % 1000 = 0 THEN printf('.%06d', nanos // 1000)
        ELSE printf('.%09d', nanos)
    END || 'Z' END AS canonical_text
FROM judged
