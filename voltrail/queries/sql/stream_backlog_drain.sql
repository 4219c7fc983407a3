SELECT drain::INT AS drain, count(message_id) AS deliveries,
       count(message_id) - count(fault) AS enriched_rows, count(fault) AS dropped_rows,
       min(publish_time) AS oldest_published, max(publish_time) AS newest_published,
       count(message_id) > 10000 AS backlog_high,
       (epoch_us(newest_published) - epoch_us(oldest_published) > 86400000000) IS TRUE
           AS beyond_retention
FROM range(1, 4) drains(drain)
LEFT JOIN (deliveries JOIN messages USING (message_id))
    ON drain = if(publish_time < TIMESTAMPTZ '2025-06-04 06:00:00Z', 1, 2)
GROUP BY drains.drain
