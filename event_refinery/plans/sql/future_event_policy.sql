SELECT topic, "partition", "offset", "timestamp", occurred.instant AS occurredAt,
    epoch_us(occurred.instant) - epoch_us("timestamp") AS ahead_micros, clock_error
FROM checked_messages
WHERE origin = 'bronze' AND occurred.instant IS NOT NULL
