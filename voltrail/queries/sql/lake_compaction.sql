SELECT event_date, count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicles,
       min(timestamp) AS first_reading, max(timestamp) AS last_reading
FROM finite_rows WHERE timestamp IS NOT NULL GROUP BY event_date
