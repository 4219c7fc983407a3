SELECT *, readings / sum(readings) OVER (PARTITION BY event_date) AS share
FROM (
    SELECT event_date, if(charging_status, 'CHARGING', if(speed > 0, 'DRIVING', 'IDLE')) AS state,
           count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles
    FROM fact GROUP BY ALL
)
