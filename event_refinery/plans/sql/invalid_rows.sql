SELECT eventId, validation_error, value FROM basic_validation WHERE NOT valid
