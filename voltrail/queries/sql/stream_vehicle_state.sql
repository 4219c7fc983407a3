SELECT vehicle_id, timestamp, message_id, latitude, longitude, battery_soc, battery_temperature,
       if(charging_status, 'CHARGING', if(speed > 0, 'DRIVING', 'IDLE')) AS state
FROM live
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp DESC, message_id DESC) = 1
