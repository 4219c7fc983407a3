SELECT vehicle_id, model, manufacture_year, battery_capacity_kwh, fleet, region, retired,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       (row_number() OVER w)::INT AS version
FROM (
    SELECT *, (model, manufacture_year, battery_capacity_kwh, fleet, region, retired) AS state
    FROM effective_records
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY vehicle_id ORDER BY updated_at)
)
WINDOW w AS (PARTITION BY vehicle_id ORDER BY updated_at)
