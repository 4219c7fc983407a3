SELECT vehicle_id, readings, if(fits, COLUMNS('slope|volts'), NULL)
FROM (
    SELECT vehicle_id, count(*) AS readings,
           count(*) >= 10 AND count(DISTINCT battery_soc) > 1 AS fits,
           regr_slope(battery_voltage, battery_soc - 50) AS slope,
           regr_intercept(battery_voltage, battery_soc - 50) AS volts_at_half
    FROM readings
    WHERE vehicle_id IS NOT NULL AND battery_soc BETWEEN 0 AND 100 AND battery_voltage IS NOT NULL
    GROUP BY vehicle_id
)
