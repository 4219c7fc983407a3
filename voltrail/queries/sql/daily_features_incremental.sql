SELECT * EXCLUDE (source), EXISTS (
    SELECT 1 FROM corrections c WHERE c.vehicle_id = d.vehicle_id AND c.event_date = d.event_date
) AS recomputed
FROM daily d WHERE source = 'corrected'
