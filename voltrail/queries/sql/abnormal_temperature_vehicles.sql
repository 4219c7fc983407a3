SELECT vehicle_id, count(*) FILTER (battery_temperature > p95) AS readings_above_p95,
       round(max(battery_temperature) + sign(max(battery_temperature)) * 1e-9, 2) AS max_batt_temp,
       p95
FROM (SELECT *, (SELECT quantile_disc(battery_temperature, 0.95) FROM fact) AS p95 FROM fact)
GROUP BY vehicle_id, p95 HAVING readings_above_p95 > 0
ORDER BY readings_above_p95 DESC, vehicle_id NULLS FIRST LIMIT 5
