SELECT vehicle_id, event_date, count(*) AS messages,
       round(max(battery_temperature) + sign(max(battery_temperature)) * 1e-9, 2) AS max_batt_temp
FROM live GROUP BY ALL
