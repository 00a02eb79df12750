-- The eight analytic columns of log rows whose ts text is at or after the warehouse cutoff.
WITH c AS (
  SELECT coalesce(strftime(timezone('UTC', max(latest_update_time)), '%Y-%m-%d %H:%M:%S'),
                  '1998-01-01 23:59:59') AS cutoff
  FROM hourly_facts
)
SELECT create_time, bid, campaign_id, custom_track, group_id, job_id, publisher_id, ts
FROM log_tracking WHERE ts IS NOT NULL AND ts >= (SELECT cutoff FROM c)
