SELECT DISTINCT s.topic, s."partition", s."offset", s.eventId,
    CASE
        WHEN NOT valid THEN 'invalid'
        WHEN s.canonical_json = stored.canonical_json THEN 'history_duplicate'
        WHEN stored.eventId IS NOT NULL THEN 'history_conflict'
        WHEN (s.topic, s."partition", s."offset") = (winner.topic, winner."partition", winner."offset")
            THEN 'accepted'
        WHEN s.canonical_json = winner.canonical_json THEN 'batch_duplicate'
        ELSE 'batch_conflict'
    END AS outcome,
    validation_error
FROM strict_validation AS s
LEFT JOIN event_history AS stored ON s.eventId = stored.eventId
LEFT JOIN first_valid_publications AS winner ON s.eventId = winner.eventId
