SELECT vehicle_id, event_date, count(*) AS readings, 288::BIGINT AS expected,
       count(DISTINCT floor(epoch(timestamp) / 300)) AS filled_slots,
       if(filled_slots < 288, 'short', if(count(*) = 288, 'complete', 'excess')) AS status
FROM named GROUP BY vehicle_id, event_date
