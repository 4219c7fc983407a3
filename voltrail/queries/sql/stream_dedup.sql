SELECT vehicle_id, timestamp, latitude, longitude, battery_soc, battery_voltage,
       battery_temperature, motor_temperature, speed, odometer, charging_status, power_consumption,
       message_id, publish_time
FROM live
QUALIFY row_number() OVER (PARTITION BY vehicle_id, timestamp ORDER BY publish_time, message_id) = 1
