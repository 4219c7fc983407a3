SELECT message_id, publish_time, fault AS reason, count(*) AS deliveries,
       octet_length(payload) AS payload_bytes
FROM telemetry_messages JOIN messages USING (message_id, publish_time)
WHERE fault IS NOT NULL GROUP BY ALL
