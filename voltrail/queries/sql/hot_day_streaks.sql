WITH hot AS (
    SELECT vehicle_id, event_date, max(battery_temperature) AS peak,
           quantile_disc(peak, 0.95) OVER () AS threshold
    FROM named GROUP BY vehicle_id, event_date QUALIFY peak > threshold
)
SELECT vehicle_id, min(event_date) AS first_day, max(event_date) AS last_day, count(*) AS hot_days,
       max(peak) AS max_batt_temp, threshold
FROM (
    SELECT *, event_date - (row_number() OVER w)::INT AS streak
    FROM hot WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_date)
)
GROUP BY vehicle_id, streak, threshold HAVING hot_days >= 2
