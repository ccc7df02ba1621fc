-- Text after a first string or object is cut off. Single quotes are beyond DuckDB; unit tests cover them.
WITH heads AS (
    SELECT *, CASE
        WHEN json_valid(value) THEN value
        WHEN regexp_matches(value, '^\s*"') THEN regexp_extract(value, '^\s*"([^"\\]|\\.)*"')
        ELSE list_filter(
            list_transform(
                range(1, len(split(value, '}'))), lambda n: array_to_string(split(value, '}')[:n], '}') || '}'),
            lambda head: json_valid(head))[1]
    END AS head
    FROM bronze_records
), documents AS (
    SELECT *, row_number() OVER (ORDER BY topic, "partition", "offset") AS message,
        CASE WHEN NOT regexp_matches(regexp_replace(head, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN head END AS document
    FROM heads
), members AS (
    SELECT message,
        arg_max(member.value, member.id) FILTER (member.key = 'eventId') ->> '$' AS eventId,
        arg_max(member.value, member.id) FILTER (member.key = 'eventType') ->> '$' AS eventType,
        (arg_max(member.value, member.id) FILTER (member.key = 'eventVersion'))::VARCHAR AS version,
        arg_max(member.value, member.id) FILTER (member.key = 'occurredAt') ->> '$' AS occurred,
        arg_max(member.value, member.id) FILTER (member.key = 'resourceId') ->> '$' AS resourceId,
        arg_max(member.value, member.id) FILTER (member.key = 'holderRef') ->> '$' AS holderRef,
        arg_max(member.value, member.id) FILTER (member.key = 'payload') AS payload
    FROM documents, json_each(document) AS member
    GROUP BY message
), holds AS (
    SELECT message, arg_max(member.value, member.id) ->> '$' AS holdId
    FROM members, json_each(payload) AS member
    WHERE member.key = 'holdId'
    GROUP BY message
)
SELECT key, value, topic, "partition", "offset", "timestamp", eventId, eventType,
    CASE WHEN regexp_full_match(version, '-?\d+') THEN try_cast(version AS INT) END AS eventVersion,
    CASE
        WHEN occurred LIKE '0000%' THEN NULL
        WHEN regexp_full_match(occurred, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?')
            THEN make_timestamptz(epoch_us(try_cast(occurred AS TIMESTAMP)))
        WHEN regexp_full_match(occurred, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast(occurred AS TIMESTAMPTZ)
    END AS occurredAt,
    resourceId, holderRef,
    CASE
        -- A raw control character in a string hides all fields, but is not malformed.
        WHEN document IS NULL AND NOT json_valid(value) AND json_valid(regexp_replace(value, '[\x00-\x1f]', ' ', 'g'))
            AND NOT regexp_matches(regexp_replace(value, '"([^"\\]|\\.)*"', '', 'g'), '[^\t\n\r -~]')
            THEN 'missing_event_id'
        WHEN document IS NULL THEN 'invalid_json'
        WHEN coalesce(trim(eventId, ' '), '') = '' THEN 'missing_event_id'
        WHEN coalesce(trim(eventType, ' '), '') = '' THEN 'missing_event_type'
        WHEN NOT regexp_full_match(eventType, 'RESERVATION_(HOLD_CREATED|CONFIRMED|RELEASED|EXPIRED|REJECTED)')
            THEN 'unsupported_event_type'
        WHEN eventVersion IS DISTINCT FROM 1 THEN 'unsupported_event_version'
        WHEN occurredAt IS NULL THEN 'invalid_occurred_at'
        WHEN coalesce(trim(resourceId, ' '), '') = '' THEN 'missing_resource_id'
        WHEN coalesce(trim(holderRef, ' '), '') = '' THEN 'missing_holder_ref'
        WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'missing_payload'
        WHEN eventType <> 'RESERVATION_REJECTED' AND coalesce(trim(holdId, ' '), '') = '' THEN 'missing_hold_id'
    END AS validation_error,
    validation_error IS NULL AS valid
FROM documents LEFT JOIN members USING (message) LEFT JOIN holds USING (message)
