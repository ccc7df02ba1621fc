SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
    time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end,
    topic, count(*) AS records,
    count(*) FILTER (NOT valid) AS invalid, count(*) FILTER (validation_error = 'invalid_json') AS malformed,
    invalid / records AS invalid_rate
FROM strict_validation
WHERE window_end <= (SELECT max("timestamp") - INTERVAL 5 MINUTE FROM bronze_records)
GROUP BY 1, 2, 3
