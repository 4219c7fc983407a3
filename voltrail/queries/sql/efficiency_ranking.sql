SELECT *, rank() OVER (PARTITION BY model ORDER BY kwh_per_100km DESC) AS model_rank
FROM (
    SELECT vehicle_id, model, sum(speed) / 12 AS distance_km,
           sum(greatest(power_consumption, 0)) / 12 AS energy_kwh,
           round(100 * energy_kwh / distance_km + 1e-9, 2) AS kwh_per_100km
    FROM named LEFT JOIN current_records USING (vehicle_id)
    WHERE speed > 0 AND charging_status IS NOT TRUE AND power_consumption IS NOT NULL
    GROUP BY vehicle_id, model
)
