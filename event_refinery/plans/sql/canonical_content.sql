SELECT topic, "partition", "offset", eventId, canonical_json FROM strict_validation WHERE valid
