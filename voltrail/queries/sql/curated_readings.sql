SELECT vehicle_id, timestamp, latitude, longitude, battery_soc, battery_voltage,
       battery_temperature, motor_temperature, speed, odometer, charging_status, power_consumption,
       event_date
FROM named
WHERE vehicle_id <> '' AND (
    battery_soc NOT BETWEEN 0 AND 100 OR speed < 0 OR odometer < 0
    OR battery_temperature NOT BETWEEN -40 AND 120 OR (charging_status AND power_consumption > 0)
) IS NOT TRUE
QUALIFY 1 = row_number() OVER (
    PARTITION BY vehicle_id, timestamp
    ORDER BY latitude DESC, longitude DESC, battery_soc DESC, battery_voltage DESC,
             battery_temperature DESC, motor_temperature DESC, speed DESC, odometer DESC,
             charging_status DESC, power_consumption DESC
)
