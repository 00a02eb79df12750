-- Newest log ts text against the warehouse cutoff.
WITH n AS (SELECT max(ts) AS latest_event_ts FROM log_tracking),
c AS (SELECT coalesce(strftime(timezone('UTC', max(latest_update_time)), '%Y-%m-%d %H:%M:%S'),
                      '1998-01-01 23:59:59') AS cutoff FROM hourly_facts)
SELECT latest_event_ts, cutoff, coalesce(latest_event_ts > cutoff, false) AS has_new_data FROM n, c
