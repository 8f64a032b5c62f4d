-- uses: payloads
SELECT message_id, text FROM payloads
