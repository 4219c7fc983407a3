SELECT vehicle_id, timestamp, count(*) AS copies, count(DISTINCT named) AS versions,
       versions > 1 AS conflicting
FROM named GROUP BY vehicle_id, timestamp HAVING copies > 1
