SELECT vehicle_id, timestamp, battery_soc, battery_temperature, motor_temperature, speed,
       power_consumption, charging_status, anomaly_reason IS NOT NULL AS is_anomaly, anomaly_reason
FROM deliveries JOIN live USING (message_id) WHERE event_date <> DATE '2025-06-04'
UNION ALL
SELECT * EXCLUDE (event_date) FROM nightly_flags WHERE event_date = DATE '2025-06-04'
