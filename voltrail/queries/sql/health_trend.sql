WITH weeks AS (
    SELECT d.vehicle_id, d.event_date, count(battery_temperature) AS readings_7d,
           round(avg(battery_temperature) + sign(avg(battery_temperature)) * 1e-9, 2)
               AS avg_batt_temp_7d,
           if(avg_batt_temp_7d > 75, 0, round(100 - 2 * (avg_batt_temp_7d - 25) + 1e-9, 1))
               AS health_score_7d
    FROM (SELECT DISTINCT vehicle_id, event_date FROM named) d
    JOIN named n ON n.vehicle_id = d.vehicle_id AND d.event_date - n.event_date BETWEEN 0 AND 6
    GROUP BY 1, 2
)
SELECT *, round(health_score_7d - lag(health_score_7d) OVER w, 1) AS score_change
FROM weeks WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_date)
