SELECT vehicle_id, count(*) AS located, count(*) FILTER (away) AS outside,
       count(*) FILTER (latitude = 0 AND longitude = 0) AS no_fix,
       min(timestamp) FILTER (away) AS first_outside, max(timestamp) FILTER (away) AS last_outside
FROM (
    SELECT *, NOT (latitude BETWEEN 8 AND 28 AND longitude BETWEEN 72 AND 88) AS away FROM readings
)
WHERE vehicle_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY vehicle_id HAVING outside > 0
