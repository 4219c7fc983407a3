SELECT vehicle_id, lag(timestamp) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS gap_start,
       timestamp AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       ceil(gap_seconds / 300)::BIGINT - 1 AS missed_readings
FROM named QUALIFY gap_seconds > 300
