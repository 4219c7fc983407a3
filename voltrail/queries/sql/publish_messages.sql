SELECT vehicle_id,
       replace(strftime(make_timestamp(epoch_us(timestamp)), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
               '.000000', '') AS timestamp_text,
       latitude, longitude, battery_soc, battery_voltage, battery_temperature, motor_temperature,
       speed, odometer, charging_status, power_consumption
FROM fact
