SELECT vehicle_id, event_date, sum(hours) AS covered_hours,
       sum(greatest(power_consumption, 0) * hours) AS energy_kwh,
       sum(greatest(-power_consumption, 0) * hours) AS charged_kwh,
       sum(greatest(power_consumption, 0)) / 12 AS nominal_energy_kwh
FROM (
    SELECT *, least(300e6, epoch_us(lead(timestamp) OVER w) - epoch_us(timestamp)) / 3600e6 AS hours
    FROM instants WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp)
)
GROUP BY ALL
