SELECT topic, "partition",
    lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") + 1 AS first_missing,
    "offset" - 1 AS last_missing, last_missing - first_missing + 1 AS missing
FROM bronze_records
QUALIFY missing > 0
