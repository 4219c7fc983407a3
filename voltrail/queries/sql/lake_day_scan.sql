SELECT vehicle_id, timestamp, battery_soc, battery_temperature, event_date
FROM fact WHERE event_date BETWEEN DATE '2025-05-31' AND DATE '2025-06-01'
