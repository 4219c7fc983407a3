SELECT DATE '2025-06-04' AS run_date,
       (SELECT count(*) FROM fact) AS lake_rows,
       (SELECT count(*) FROM telemetry WHERE timestamp IS NULL) AS rejected_rows,
       (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT count(*) FROM vehicles) AS dim_rows,
       count(*) AS enriched_rows,
       count(*) FILTER (is_anomaly) AS flagged_rows,
       (SELECT count(*) FROM labelled) AS feature_rows,
       (SELECT count(vehicle_id) FROM labelled) AS prediction_rows
FROM nightly_flags WHERE event_date = DATE '2025-06-04'
