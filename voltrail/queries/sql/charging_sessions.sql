SELECT vehicle_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS readings,
       arg_min_null(battery_soc, timestamp) AS start_soc,
       arg_max_null(battery_soc, timestamp) AS end_soc,
       coalesce(sum(-power_consumption), 0) / 12 AS energy_charged_kwh,
       max(battery_temperature) AS max_batt_temp
FROM (
    SELECT *, count(*) FILTER (charging_status IS NOT TRUE)
              OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS breaks
    FROM instants
)
WHERE charging_status GROUP BY vehicle_id, breaks
