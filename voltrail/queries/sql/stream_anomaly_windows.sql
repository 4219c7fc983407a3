SELECT vehicle_id, to_timestamp((floor(epoch(timestamp) / 900) - quarters) * 900) AS window_start,
       count(*) AS messages, count(anomaly_reason) AS anomalies,
       max(battery_temperature) AS max_batt_temp
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters FROM live)
GROUP BY 1, 2 HAVING anomalies > 0
