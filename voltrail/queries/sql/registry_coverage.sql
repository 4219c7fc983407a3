SELECT vehicle_id,
       CASE WHEN record_id IS NULL THEN 'unregistered'
            WHEN retired AND last_reading > updated_at THEN 'retired_reporting'
            WHEN retired IS NOT TRUE AND last_reading IS NULL THEN 'silent' END AS finding,
       coalesce(n, 0) AS readings, last_reading
FROM (SELECT vehicle_id, count(*) AS n, max(timestamp) AS last_reading FROM named GROUP BY ALL)
FULL JOIN current_records USING (vehicle_id)
WHERE finding IS NOT NULL
