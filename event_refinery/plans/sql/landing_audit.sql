SELECT DISTINCT "partition", "offset", CASE
    WHEN stored.topic IS NULL THEN if("offset" < highest, 'missed', 'pending')
    WHEN (held.key, held.value, held."timestamp")
        IS NOT DISTINCT FROM (stored.key, stored.value, stored."timestamp") THEN 'landed'
    ELSE 'differs'
END AS status
FROM landed_records AS held
LEFT JOIN bronze_records AS stored USING (topic, "partition", "offset")
LEFT JOIN (SELECT topic, "partition", max("offset") AS highest FROM bronze_records GROUP BY ALL)
    USING (topic, "partition")
