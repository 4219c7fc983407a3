SELECT event_date, DATE '2026-06-02' - event_date >= 365 AS expired,
       if(expired, count(upload_id), 0) AS saved_rows, if(expired, 0, count(*)) AS lake_rows,
       count(*) - if(expired, 0, count(upload_id)) AS fact_rows
FROM finite_rows WHERE timestamp IS NOT NULL GROUP BY event_date
