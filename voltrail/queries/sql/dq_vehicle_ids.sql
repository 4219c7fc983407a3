SELECT vehicle_id, printf('EV-%04d', number) AS intended_id, readings, last_reading
FROM (
    SELECT vehicle_id, count(*) AS readings, max(timestamp) AS last_reading,
           try_cast(regexp_extract(translate(vehicle_id, '０１２３４５６７８９', '0123456789'),
                                   '(?i)^\s*EV-([0-9]+)\s*$', 1) AS BIGINT) AS number
    FROM telemetry WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
)
WHERE intended_id IS DISTINCT FROM vehicle_id
