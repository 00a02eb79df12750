-- The newest ts text of the log over all rows and actions.
SELECT max(ts) AS latest_event_ts FROM log_tracking
