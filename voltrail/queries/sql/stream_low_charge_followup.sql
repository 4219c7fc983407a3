SELECT w.vehicle_id, w.timestamp AS warned_at, min(w.battery_soc) AS battery_soc,
       min(c.timestamp) AS charging_at
FROM live w
LEFT JOIN live c ON c.vehicle_id = w.vehicle_id AND c.charging_status
    AND epoch_us(c.timestamp) - epoch_us(w.timestamp) BETWEEN 1 AND 3600e6
WHERE contains(w.anomaly_reason, 'low_soc_while_driving') GROUP BY 1, 2
