SELECT rule, count(sound) AS checked, count(*) FILTER (NOT sound) AS violations,
       count(DISTINCT vehicle_id) FILTER (NOT sound) AS vehicles
FROM (
    SELECT vehicle_id,
           unnest(['soc_range', 'speed_nonnegative', 'odometer_nonnegative', 'battery_temp_range',
                   'charging_power']) AS rule,
           unnest([battery_soc BETWEEN 0 AND 100, speed >= 0, odometer >= 0,
                   battery_temperature BETWEEN -40 AND 120,
                   if(charging_status, power_consumption <= 0, NULL)]) AS sound
    -- A row of nulls is checked by no rule, but gives each a result when there are no readings.
    FROM (SELECT * FROM readings UNION ALL BY NAME SELECT NULL AS vehicle_id)
)
GROUP BY rule
