WITH RECURSIVE pairs AS (
    SELECT eventId, holdId FROM event_history UNION SELECT eventId, holdId FROM strict_validation
), links AS (
    SELECT DISTINCT a.holdId, b.holdId AS other
    FROM pairs AS a JOIN pairs AS b ON a.eventId = b.eventId AND a.holdId <> b.holdId
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.holdId, links.other FROM reachable JOIN links ON reachable.other = links.holdId
)
SELECT holdId, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY holdId
