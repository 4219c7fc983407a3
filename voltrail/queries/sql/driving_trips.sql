WITH marked AS (
    SELECT *,
           (lag(driving) OVER w AND epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) <= 900e6)
              IS NOT TRUE AS opens
    FROM (SELECT *, speed > 0 AND charging_status IS NOT TRUE AS driving FROM instants)
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp)
)
SELECT vehicle_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS readings,
       arg_max(odometer, timestamp) - arg_min(odometer, timestamp) AS distance_km,
       max(speed) AS max_speed, sum(greatest(power_consumption, 0)) / 12 AS energy_kwh
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS trip
    FROM marked WHERE driving
)
GROUP BY vehicle_id, trip
