SELECT vehicle_id, count(*) AS sessions,
       round(avg(battery_soc) + sign(avg(battery_soc)) * 1e-9, 2) AS avg_soc_at_start
FROM starts GROUP BY vehicle_id ORDER BY avg_soc_at_start NULLS FIRST
