WITH verdicts AS (
    SELECT vehicle_id, timestamp,
           unnest(['battery_temp_high', 'motor_temp_high', 'low_soc_while_driving']) AS reason,
           unnest([battery_temperature, motor_temperature, battery_soc]) AS value,
           unnest([battery_temperature > 38, motor_temperature > 70,
                   battery_soc < 15 AND speed > 0 AND charging_status IS NOT TRUE]) AS fired
    FROM instants
),
marked AS (
    SELECT *, (lag(fired) OVER w AND epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) <= 900e6)
              IS NOT TRUE AS opens
    FROM verdicts WINDOW w AS (PARTITION BY vehicle_id, reason ORDER BY timestamp)
)
SELECT vehicle_id, reason, min(timestamp) AS start_time, max(timestamp) AS end_time,
       count(*) AS readings,
       if(reason = 'low_soc_while_driving', min(value), max(value)) AS worst_value
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY vehicle_id, reason ORDER BY timestamp) AS episode
    FROM marked WHERE fired
)
GROUP BY vehicle_id, reason, episode
