SELECT is_anomaly, count(*) AS vehicle_days,
       sum(count(is_anomaly)) OVER () / nullif(2 * count(is_anomaly), 0) AS class_weight, threshold
FROM labelled GROUP BY is_anomaly, threshold
