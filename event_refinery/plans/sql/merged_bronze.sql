SELECT * FROM bronze_records
UNION ALL
SELECT * FROM landed_records ANTI JOIN bronze_records USING (topic, "partition", "offset")
