SELECT model, round(COLUMNS('^avg_') + sign(COLUMNS('^avg_')) * 1e-9, 2)
FROM (
    SELECT model, avg(battery_soc) AS avg_soc, avg(battery_temperature) AS avg_batt_temp,
           avg(battery_voltage) AS avg_voltage
    FROM fact JOIN vehicles USING (vehicle_id) GROUP BY model
)
ORDER BY model NULLS FIRST
