SELECT vehicle_id, model, manufacture_year, battery_capacity_kwh, fleet, region, updated_at,
       record_id
FROM current_records WHERE retired IS NOT TRUE
