WITH last_charges AS (
    SELECT vehicle_id, timestamp, battery_soc FROM named WHERE battery_soc BETWEEN 0 AND 100
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vehicle_id ORDER BY timestamp DESC, battery_soc DESC
    )
),
consumption AS (
    SELECT vehicle_id, sum(greatest(power_consumption, 0)) / sum(speed) AS kwh_per_km
    FROM named WHERE speed > 0 AND charging_status IS NOT TRUE AND power_consumption IS NOT NULL
    GROUP BY vehicle_id
)
SELECT vehicle_id, timestamp, battery_soc,
       if(battery_capacity_kwh > 0, battery_capacity_kwh * battery_soc / 100, NULL) AS stored_kwh,
       kwh_per_km, stored_kwh / nullif(kwh_per_km, 0) AS range_km
FROM last_charges
LEFT JOIN consumption USING (vehicle_id)
LEFT JOIN current_records USING (vehicle_id)
