SELECT vehicle_id, count(*) AS checked, count(*) FILTER (residual > 0.01) AS violations,
       max(residual) AS max_abs_residual
FROM (
    SELECT *, round(abs(battery_voltage - (400 + (battery_soc - 50) * 0.4)) + 1e-9, 3) AS residual
    FROM readings
)
WHERE vehicle_id IS NOT NULL AND residual IS NOT NULL GROUP BY vehicle_id
