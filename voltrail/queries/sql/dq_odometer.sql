SELECT vehicle_id, timestamp, lag(timestamp) OVER w AS previous_timestamp, odometer,
       lag(odometer) OVER w AS previous_odometer, previous_odometer - odometer AS drop_km
FROM named WHERE odometer IS NOT NULL
WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp, odometer)
QUALIFY drop_km > 0
