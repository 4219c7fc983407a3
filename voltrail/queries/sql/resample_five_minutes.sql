SELECT vehicle_id, to_timestamp((floor(epoch(timestamp) / 300) + age) * 300) AS slot_start,
       count(*) FILTER (age = 0) AS readings, max(timestamp) AS source_time,
       arg_max_null(COLUMNS('battery_soc|battery_temp|power'), timestamp),
       arg_max_null(charging_status, timestamp) AS charging_status
FROM (SELECT *, unnest([0, 1, 2]) AS age FROM instants)
GROUP BY 1, 2
