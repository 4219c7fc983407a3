SELECT count(battery_temperature) AS readings, min(battery_temperature) AS min_temp,
       avg(battery_temperature) AS avg_temp, quantile_disc(battery_temperature, 0.95) AS p95_temp,
       max(battery_temperature) AS max_temp
FROM fact
