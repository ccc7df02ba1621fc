SELECT eventId, winner.topic, winner."partition", winner."offset", winner."timestamp",
    count(*) AS publications,
    count(*) FILTER (copy.canonical_json = winner.canonical_json) - 1 AS duplicates,
    count(*) FILTER (copy.canonical_json <> winner.canonical_json) AS conflicts,
    max(copy."timestamp") AS last_timestamp
FROM first_valid_publications AS winner
JOIN (SELECT DISTINCT * FROM strict_validation) AS copy USING (eventId)
GROUP BY ALL
