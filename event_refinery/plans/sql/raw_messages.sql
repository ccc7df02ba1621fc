-- Every text that a plan parses, by origin, with the text itself as document if it is standard JSON.
WITH texts AS (
    SELECT 'bronze' AS origin, * FROM bronze_records
    UNION ALL BY NAME
    SELECT 'broker' AS origin, * FROM landed_records
    UNION ALL BY NAME
    SELECT 'quarantine' AS origin, * EXCLUDE (eventId) FROM quarantine_history
    UNION ALL BY NAME
    SELECT 'history' AS origin, eventId AS stored_id, key, canonical_json AS value, "timestamp"
    FROM event_history
)
SELECT *,
    row_number() OVER (ORDER BY origin, stored_id, quarantine_key, topic, "partition", "offset") AS message,
    -- DuckDB also takes NaN, Infinity and trailing commas, so look for those outside of strings.
    CASE WHEN json_valid(value) AND NOT regexp_matches(
        regexp_replace(value, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
    THEN value END AS document
FROM texts
