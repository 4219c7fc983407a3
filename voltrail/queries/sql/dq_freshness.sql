WITH known AS (SELECT * FROM fact WHERE timestamp <= TIMESTAMPTZ '2025-06-05 00:00:00Z')
SELECT *,
       (epoch_us(TIMESTAMPTZ '2025-06-05 00:00:00Z') - epoch_us(last_reading)) / 3600e6
           AS age_hours,
       coalesce(age_hours > 25, true) AS stale
FROM (
    SELECT 'vehicle' AS scope, vehicle_id, max(timestamp) AS last_reading
    FROM known WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
    UNION ALL
    SELECT 'fleet', NULL, max(timestamp) FROM known
)
