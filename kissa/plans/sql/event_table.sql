-- with: event_rows
SELECT * FROM event_rows
