SELECT vehicle_id, charging_intervals, round(charging_intervals / 12 + 1e-9, 2) AS charging_hours,
       round(energy + sign(energy) * 1e-9, 2) AS energy_charged_kwh
FROM (
    SELECT vehicle_id, count(*) FILTER (charging_status) AS charging_intervals,
           sum(if(charging_status, -power_consumption, 0)) / 12 AS energy
    FROM fact GROUP BY vehicle_id
)
ORDER BY energy_charged_kwh DESC NULLS LAST, vehicle_id NULLS FIRST LIMIT 5
