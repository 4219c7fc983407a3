SELECT event_date, count(*) FILTER (is_landed) AS landed_rows,
       count(*) FILTER (NOT is_landed) AS enriched_rows, count(anomaly_reason) AS anomalous_rows
FROM (
    SELECT event_date, false AS is_landed, anomaly_reason
    FROM deliveries JOIN live USING (message_id)
    UNION ALL
    SELECT event_date, true, NULL FROM landed
)
GROUP BY event_date
