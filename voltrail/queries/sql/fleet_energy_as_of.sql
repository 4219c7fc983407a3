SELECT event_date, if(r.retired, NULL, r.fleet) AS fleet, count(*) AS readings,
       count(DISTINCT n.vehicle_id) AS vehicles,
       sum(greatest(power_consumption, 0)) / 12 AS energy_kwh,
       sum(greatest(-power_consumption, 0)) / 12 AS charged_kwh
FROM named n
ASOF LEFT JOIN effective_records r ON n.vehicle_id = r.vehicle_id AND n.timestamp >= r.updated_at
GROUP BY 1, 2
