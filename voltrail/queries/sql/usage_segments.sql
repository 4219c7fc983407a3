SELECT vehicle_id, avg(speed) AS avg_speed, avg(battery_temperature) AS avg_batt_temp,
       count(*) FILTER (charging_status) / count(*) AS charging_share
FROM named GROUP BY vehicle_id HAVING avg_speed IS NOT NULL AND avg_batt_temp IS NOT NULL
