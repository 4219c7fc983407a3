WITH sensor_days AS (
    UNPIVOT (
        SELECT vehicle_id, event_date, count(*) AS readings,
               count(COLUMNS(* EXCLUDE (upload_id, received_at, vehicle_id, timestamp, event_date)))
        FROM named GROUP BY ALL
    ) ON COLUMNS(* EXCLUDE (vehicle_id, event_date, readings)) INTO NAME sensor VALUE known
),
numbered AS (
    SELECT *, count(*) FILTER (known > 0) OVER w AS later_working_days
    FROM sensor_days WINDOW w AS (PARTITION BY vehicle_id, sensor ORDER BY event_date DESC)
)
SELECT vehicle_id, sensor, min(event_date) AS first_day, max(event_date) AS last_day,
       sum(readings)::BIGINT AS readings, later_working_days = 0 AS ongoing
FROM numbered WHERE known = 0
GROUP BY vehicle_id, sensor, later_working_days
