SELECT count(*) AS row_count, count(DISTINCT event_date) AS day_count FROM fact
