WITH sightings AS (
    SELECT DISTINCT origin, coalesce(stored_id, claimed_id) AS eventId, quarantine_key,
        topic, "partition", "offset", "timestamp"
    FROM validated_messages
)
SELECT eventId,
    count(*) FILTER (origin = 'broker') AS broker_copies,
    count(*) FILTER (origin = 'bronze') AS bronze_copies,
    count(*) FILTER (origin = 'quarantine') AS quarantined_copies,
    bool_or(origin = 'history') AS in_history,
    min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM sightings
WHERE eventId IS NOT NULL
GROUP BY eventId
