WITH spans AS (
    SELECT holdId, resourceId, created_at, coalesce(ended_at, expires_at) AS closed_at
    FROM hold_lifecycle
    WHERE coalesce(ended_at, expires_at) > created_at
), levels AS (
    SELECT a.resourceId, a.holdId, a.created_at, count(*) AS level
    FROM spans AS a JOIN spans AS b
        ON a.resourceId = b.resourceId AND b.created_at <= a.created_at AND a.created_at < b.closed_at
    GROUP BY ALL
)
SELECT resourceId, count(*) AS holds, max(level) AS peak_open,
    first(created_at ORDER BY level DESC, created_at) AS peak_at
FROM levels
GROUP BY resourceId
