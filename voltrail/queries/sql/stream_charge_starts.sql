SELECT vehicle_id, timestamp, battery_soc
FROM (
    SELECT * FROM live
    QUALIFY message_id = max(message_id) OVER (PARTITION BY vehicle_id, timestamp)
)
QUALIFY charging_status
    AND lag(charging_status) OVER (PARTITION BY vehicle_id ORDER BY timestamp) IS NOT TRUE
