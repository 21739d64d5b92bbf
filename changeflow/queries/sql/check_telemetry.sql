SELECT time_generated, event_id, errors FROM processed WHERE errors <> ''
