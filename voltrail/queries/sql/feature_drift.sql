WITH measures AS (
    SELECT event_date, COLUMNS(* EXCLUDE (source, vehicle_id, event_date))::DOUBLE
    FROM daily WHERE source = 'lake'
    -- A row of nulls gives each feature a result when there are no readings.
    UNION ALL BY NAME SELECT NULL AS event_date
),
sides AS (
    SELECT feature, value, if(event_date < DATE '2025-06-04', value, NULL) AS earlier,
           if(event_date = DATE '2025-06-04', value, NULL) AS today
    FROM measures UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (event_date))))
)
SELECT feature, count(earlier) AS baseline_rows, count(today) AS current_rows,
       avg(earlier) AS baseline_mean, avg(today) AS current_mean, max(distance) AS ks_distance
FROM (
    SELECT *, abs(count(earlier) OVER so_far / nullif(count(earlier) OVER whole, 0)
                  - count(today) OVER so_far / nullif(count(today) OVER whole, 0)) AS distance
    FROM sides
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
GROUP BY feature
