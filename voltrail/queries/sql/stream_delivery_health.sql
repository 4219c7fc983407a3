SELECT to_timestamp(floor(epoch(publish_time) / 3600) * 3600) AS hour_start,
       count(*) AS deliveries, count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (fault IS NOT NULL) AS invalid,
       count(DISTINCT message_id) FILTER (delay > 300) AS late,
       count(DISTINCT message_id) FILTER (delay < 0) AS early, max(delay) AS max_lag_seconds
FROM (
    SELECT *, if(fault IS NULL, epoch_us(publish_time) - epoch_us(timestamp), NULL) / 1e6 AS delay
    FROM deliveries JOIN messages USING (message_id)
)
GROUP BY 1
