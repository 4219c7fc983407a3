SELECT vehicle_id, model,
       round(sum(if(power_consumption < 0, 0, power_consumption)) / 12 + 1e-9, 2) AS energy_kwh
FROM fact JOIN vehicles USING (vehicle_id)
GROUP BY ALL ORDER BY energy_kwh DESC NULLS LAST, vehicle_id LIMIT 5
