SELECT event_date, model, reason, count(*) AS readings, count(*) FILTER (fired) AS flagged,
       count(DISTINCT vehicle_id) FILTER (fired) AS vehicles, flagged / count(*) AS rate
FROM (
    SELECT vehicle_id, event_date, model,
           unnest(['battery_temp_high', 'motor_temp_high', 'low_soc_while_driving']) AS reason,
           unnest([battery_temperature > 38, motor_temperature > 70,
                   battery_soc < 15 AND speed > 0 AND charging_status IS NOT TRUE]) AS fired
    FROM fact JOIN vehicles USING (vehicle_id)
)
GROUP BY event_date, model, reason
