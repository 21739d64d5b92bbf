SELECT event_id, message_key, message_value FROM feed_rows JOIN wire_envelopes USING (event_id) WHERE origin = 'feed'
