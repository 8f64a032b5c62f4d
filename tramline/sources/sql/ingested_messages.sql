-- uses: parsed_messages
SELECT * EXCLUDE (received, value, text, body, event_second) FROM parsed_messages
