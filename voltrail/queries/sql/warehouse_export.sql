SELECT f.* EXCLUDE (upload_id, received_at), v.model, h.health_score
FROM fact f
JOIN vehicles v ON v.vehicle_id IS NOT DISTINCT FROM f.vehicle_id
JOIN health h ON h.vehicle_id IS NOT DISTINCT FROM f.vehicle_id AND h.source = 'lake'
