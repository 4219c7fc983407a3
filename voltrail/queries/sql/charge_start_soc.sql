SELECT charging_sessions, round(COLUMNS('_start$') + sign(COLUMNS('_start$')) * 1e-9, 2)
FROM (
    SELECT count(*) AS charging_sessions, avg(battery_soc) AS avg_soc_at_charge_start,
           min(battery_soc) AS min_soc_at_charge_start, max(battery_soc) AS max_soc_at_charge_start
    FROM starts
)
