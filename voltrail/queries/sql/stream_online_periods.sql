WITH marked AS (
    SELECT *, (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) <= 1800e6) IS NOT TRUE AS opens
    FROM live WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp)
)
SELECT vehicle_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS messages,
       min(battery_soc) AS min_soc
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS n FROM marked)
GROUP BY vehicle_id, n
