WITH tallies AS (
    SELECT holdId, count(*) FILTER (eventType = 'RESERVATION_HOLD_CREATED') AS creations,
        count(*) FILTER (
            eventType IN ('RESERVATION_CONFIRMED', 'RESERVATION_RELEASED', 'RESERVATION_EXPIRED')) AS endings,
        count(DISTINCT holderRef) AS holders, count(DISTINCT resourceId) AS resources
    FROM event_history
    GROUP BY holdId
), flags AS (
    SELECT holdId, resourceId, event_count,
        creations = 0 AS no_creation, creations > 1 AS repeated_creation, endings > 1 AS repeated_ending,
        ended_at < created_at AS ended_before_creation,
        status = 'confirmed' AND ended_at > expires_at AS confirmed_after_expiry,
        holders > 1 AS holder_changed, resources > 1 AS resource_changed
    FROM hold_lifecycle JOIN tallies USING (holdId)
)
SELECT holdId, anomaly, resourceId, event_count
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (holdId, resourceId, event_count)) INTO NAME anomaly VALUE applies)
WHERE applies
