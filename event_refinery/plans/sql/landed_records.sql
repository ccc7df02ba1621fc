-- The reservation topic as Bronze rows. Bytes are cut into UTF-8 characters and broken pieces.
WITH texts AS (
    SELECT *, list_transform([key, value], lambda bytes: coalesce(try(decode(bytes)), array_to_string(
        list_transform(
            regexp_extract_all(hex(bytes),
                '(C[2-9A-F]|D.)[89AB].|(E0[AB].|ED[89].|E[1-9ABCEF][89AB].)([89AB].)?'
                || '|(F0[9AB].|F[1-3][89AB].|F48.)([89AB].){0,2}|..'),
            lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))),
        ''))) AS text
    FROM topic_records
    WHERE topic = 'reservation.events.v1'
)
SELECT text[1] AS key, text[2] AS value, topic, "partition", "offset", "timestamp" FROM texts
