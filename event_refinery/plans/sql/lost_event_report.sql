WITH bad AS (
    SELECT claimed_id AS eventId, topic, "partition", "offset", "timestamp",
        coalesce(quarantine_key, concat_ws(':', topic, "partition", "offset")) AS publication,
        coalesce(quarantine_reason, validation_error) AS why
    FROM validated_messages
    WHERE origin = 'quarantine' OR (origin = 'bronze' AND NOT valid)
    QUALIFY row_number() OVER (PARTITION BY publication ORDER BY origin = 'bronze') = 1
)
SELECT eventId, count(*) OVER (PARTITION BY eventId) AS bad_publications,
    why AS first_reason, publication AS first_quarantine_key
FROM bad ANTI JOIN curated_events USING (eventId)
WHERE eventId IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY eventId ORDER BY "timestamp" NULLS FIRST, topic, "partition", "offset", publication) = 1
