WITH steps AS (
    SELECT vehicle_id, (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 1e6 AS seconds,
           lag(battery_soc) OVER w - battery_soc AS loss,
           CASE WHEN loss NOT BETWEEN -1 AND 1 + 3 * (seconds / 3600) THEN 'rejected'
                WHEN seconds <= 300 THEN 'idle' ELSE 'asleep' END AS kind
    FROM instants WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp)
    QUALIFY odometer = lag(odometer) OVER w AND speed = 0
        AND NOT charging_status AND NOT lag(charging_status) OVER w
        AND battery_soc BETWEEN 0 AND 100 AND lag(battery_soc) OVER w BETWEEN 0 AND 100
)
SELECT vehicle_id, sum(if(kind = 'idle', seconds, 0)) / 3600 AS idle_hours,
       sum(if(kind = 'asleep', seconds, 0)) / 3600 AS asleep_hours,
       count(*) FILTER (kind = 'rejected') AS rejected_steps,
       24 * sum(loss) FILTER (kind = 'idle') / idle_hours AS idle_pct_per_day,
       24 * sum(loss) FILTER (kind = 'asleep') / asleep_hours AS asleep_pct_per_day
FROM steps GROUP BY vehicle_id
