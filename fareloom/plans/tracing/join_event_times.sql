-- One row per ride with its event times.
SELECT * FROM ride_event_times
