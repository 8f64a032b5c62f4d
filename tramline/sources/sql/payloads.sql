-- Messages with their text, and with their body if that text is a JSON object.
SELECT message_id,
       make_timestamp(epoch_us(broker_time)) AS received,
       value,
       try(decode(value)) AS text,
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
FROM telemetry_messages
