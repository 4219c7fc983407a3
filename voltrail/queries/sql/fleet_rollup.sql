SELECT (3 - bit_count(grouping(event_date, model, manufacture_year)))::INT AS level,
       event_date, model, manufacture_year, count(*) AS readings,
       count(DISTINCT vehicle_id) AS vehicles,
       coalesce(sum(greatest(power_consumption, 0)), 0) / 12 AS energy_kwh,
       count(*) FILTER (charging_status) / 12 AS charging_hours,
       avg(battery_temperature) AS avg_batt_temp
FROM fact JOIN vehicles USING (vehicle_id)
GROUP BY ROLLUP (event_date, model, manufacture_year)
