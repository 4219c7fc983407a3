WITH steps AS (
    SELECT vehicle_id, battery_soc - lag(battery_soc) OVER w AS gain, -power_consumption AS kw,
           epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) AS micros
    FROM instants WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp)
    QUALIFY charging_status AND lag(charging_status) OVER w AND micros <= 300e6 AND kw > 0
        AND battery_soc BETWEEN 0 AND 100 AND lag(battery_soc) OVER w BETWEEN 0 AND 100
)
SELECT vehicle_id, count(*) AS steps, 100 * sum(kw * micros / 3600e6) / sum(gain) AS estimated_kwh,
       battery_capacity_kwh AS rated_kwh,
       if(rated_kwh > 0, estimated_kwh / rated_kwh, NULL) AS capacity_ratio
FROM steps LEFT JOIN current_records USING (vehicle_id)
GROUP BY vehicle_id, battery_capacity_kwh HAVING round(sum(gain) + 1e-9, 2) >= 20
