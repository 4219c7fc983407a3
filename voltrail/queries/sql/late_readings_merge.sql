SELECT vehicle_id, timestamp, event_date, battery_soc, battery_voltage, battery_temperature,
       motor_temperature, speed, odometer, power_consumption, charging_status, latitude, longitude,
       upload_id
FROM corrected
