-- Events with a time and a known name.
SELECT * FROM trimmed_events WHERE dt IS NOT NULL AND event IN ('READY', 'BEGIN', 'END', 'CANCEL')
