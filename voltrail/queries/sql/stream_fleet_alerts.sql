SELECT message_id, vehicle_id, timestamp, anomaly_reason, fleet, region,
       record_id IS NOT NULL AS registered
FROM live LEFT JOIN current_records USING (vehicle_id) WHERE anomaly_reason IS NOT NULL
