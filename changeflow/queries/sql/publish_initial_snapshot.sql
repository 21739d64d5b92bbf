SELECT event_id, message_key, message_value FROM wire_envelopes WHERE origin = 'snapshot'
