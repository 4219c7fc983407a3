WITH loads AS (
    SELECT vehicle_id, region, avg(-power_consumption) AS kw,
           make_timestamp((floor(epoch(timestamp) / 300) * 300 + 19800)::BIGINT * 1000000) AS slot
    FROM fact JOIN vehicles USING (vehicle_id)
    WHERE charging_status AND power_consumption < 0 GROUP BY ALL
)
SELECT region, slot::DATE AS local_date, hour(slot)::INT AS local_hour,
       count(DISTINCT vehicle_id) AS vehicles, max(slot_vehicles) AS peak_vehicles,
       max(slot_kw) AS peak_kw, sum(kw) / 12 AS energy_kwh
FROM (
    SELECT *, count(*) OVER w AS slot_vehicles, sum(kw) OVER w AS slot_kw
    FROM loads WINDOW w AS (PARTITION BY region, slot)
)
GROUP BY ALL
