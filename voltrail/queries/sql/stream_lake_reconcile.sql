WITH versions AS (
    SELECT from_lake, vehicle_id, timestamp, event_date,
           (latitude, longitude, battery_soc, battery_voltage, battery_temperature,
            motor_temperature, speed, odometer, charging_status, power_consumption) AS content
    FROM (SELECT true AS from_lake, * FROM named UNION ALL BY NAME SELECT * FROM live)
),
keys AS (
    SELECT event_date, count(l.content) > 0 AS in_lake, count(s.content) > 0 AS in_stream,
           bool_or(l.content IS NOT DISTINCT FROM s.content) AS agrees
    FROM (SELECT * FROM versions WHERE from_lake) l
    FULL JOIN (SELECT * FROM versions WHERE from_lake IS NULL) s
        USING (vehicle_id, timestamp, event_date)
    GROUP BY vehicle_id, timestamp, event_date
)
SELECT event_date, count(*) FILTER (NOT in_stream) AS lake_only,
       count(*) FILTER (NOT in_lake) AS stream_only, count(*) FILTER (agrees) AS agreeing,
       count(*) FILTER (in_lake AND in_stream AND NOT agrees) AS differing
FROM keys GROUP BY event_date
