SELECT quarantine_reason,
    (row_number() OVER (PARTITION BY quarantine_reason ORDER BY sha256(quarantine_key)))::INT AS sample_rank,
    quarantine_key, key, value, count(*) OVER (PARTITION BY quarantine_reason) AS reason_total
FROM quarantine_history
QUALIFY sample_rank <= 20
