SELECT * EXCLUDE (event_date) FROM nightly_flags
WHERE event_date IN (DATE '2025-06-03', DATE '2025-06-04')
