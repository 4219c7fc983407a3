SELECT vehicle_id, count(*) AS readings, sum(greatest(before - soc, 0)) / 100 AS equivalent_cycles,
       count(*) FILTER (soc < 15 AND before >= 15) AS deep_discharges, min(soc) AS min_soc
FROM (
    SELECT vehicle_id, max(battery_soc) AS soc,
           lag(soc) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS before
    FROM named WHERE battery_soc BETWEEN 0 AND 100 GROUP BY vehicle_id, timestamp
)
GROUP BY vehicle_id
