WITH counts AS (
    SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_start, quarantine_reason,
        count(*) AS publications, count(DISTINCT key) AS distinct_keys
    FROM quarantine_history
    GROUP BY ALL
)
SELECT counts.*,
    counts.publications / sum(counts.publications) OVER (PARTITION BY counts.hour_start) AS share_of_hour,
    CASE WHEN counts.hour_start IS NOT NULL
        THEN counts.publications - coalesce(earlier.publications, 0) END AS change
FROM counts LEFT JOIN counts AS earlier
    ON earlier.quarantine_reason = counts.quarantine_reason
    AND earlier.hour_start = counts.hour_start - INTERVAL 1 HOUR
