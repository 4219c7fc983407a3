WITH openings AS (
    SELECT * FROM instants
    QUALIFY charging_status
        AND lag(charging_status) OVER (PARTITION BY vehicle_id ORDER BY timestamp) IS NOT TRUE
),
assigned AS (
    SELECT vehicle_id, battery_soc, (
        SELECT station_id FROM (
            SELECT station_id, 2 * 6371000 * asin(least(1, sqrt(
                sin(radians(s.latitude - o.latitude) / 2) ** 2
                + cos(radians(s.latitude)) * cos(radians(o.latitude))
                  * sin(radians(s.longitude - o.longitude) / 2) ** 2))) AS metres
            FROM charging_stations s
            WHERE abs(s.latitude) <= 90 AND abs(s.longitude) <= 180
              AND abs(o.latitude) <= 90 AND abs(o.longitude) <= 180
        )
        WHERE metres <= 200 ORDER BY metres, station_id LIMIT 1
    ) AS station_id
    FROM openings o
)
SELECT station_id, station_name, count(vehicle_id) AS sessions,
       count(DISTINCT vehicle_id) AS vehicles, avg(battery_soc) AS avg_soc_at_start
FROM charging_stations FULL JOIN assigned USING (station_id) GROUP BY 1, 2
