SELECT threshold::INT AS threshold, count(vehicle_id) AS flagged_readings,
       count(DISTINCT (vehicle_id, event_date)) FILTER (vehicle_id IS NOT NULL)
           AS flagged_vehicle_days,
       count(DISTINCT vehicle_id) AS flagged_vehicles,
       count(vehicle_id) / (SELECT nullif(count(battery_temperature), 0) FROM named)
           AS flagged_share
FROM range(30, 46) limits(threshold) LEFT JOIN named ON battery_temperature > threshold
GROUP BY limits.threshold
