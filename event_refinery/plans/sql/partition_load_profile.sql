WITH publications AS (
    SELECT *, count(key) OVER (PARTITION BY topic, "partition", key) AS key_records,
        lag("timestamp" IGNORE NULLS) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS previous
    FROM (SELECT DISTINCT * FROM bronze_records)
)
SELECT topic, "partition", count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
    coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes,
    first(key ORDER BY key_records DESC, key) AS top_key, max(key_records) AS top_key_records,
    count(*) FILTER ("timestamp" < previous) AS time_reversals
FROM publications
GROUP BY topic, "partition"
