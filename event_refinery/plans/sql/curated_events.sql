SELECT * FROM event_history
UNION ALL
SELECT * FROM first_valid_publications ANTI JOIN event_history USING (eventId)
