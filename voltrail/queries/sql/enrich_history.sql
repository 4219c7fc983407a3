SELECT vehicle_id, timestamp, battery_soc, battery_temperature, motor_temperature, speed,
       power_consumption, charging_status, reason <> '' AS is_anomaly,
       nullif(reason, '') AS anomaly_reason
FROM (
    SELECT *, concat_ws(',',
               if(battery_temperature > 38, 'battery_temp_high', NULL),
               if(motor_temperature > 70, 'motor_temp_high', NULL),
               if(battery_soc < 15 AND speed > 0 AND charging_status IS NOT TRUE,
                  'low_soc_while_driving', NULL)) AS reason
    FROM fact
)
