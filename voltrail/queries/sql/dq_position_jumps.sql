WITH fixes AS (
    SELECT vehicle_id, timestamp, latitude, longitude FROM named
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vehicle_id, timestamp ORDER BY latitude DESC, longitude DESC
    )
)
SELECT *, (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 1e6 AS seconds,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(latitude - lag(latitude) OVER w) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(lag(latitude) OVER w))
             * sin(radians(longitude - lag(longitude) OVER w) / 2) ** 2))) AS jump_km
FROM fixes WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp)
QUALIFY jump_km > 1 + 300 * seconds / 3600
