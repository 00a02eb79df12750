-- Event ids stored more than once, with the number of distinct versions over all columns.
WITH v AS (
  SELECT create_time, count(*) AS n FROM log_tracking
  GROUP BY create_time, bid, bn, campaign_id, cd, custom_track, de, dl, dt, ed, ev, group_id, id, job_id, md, publisher_id, rl, sr, ts, tz, ua, uid, utm_campaign, utm_content, utm_medium, utm_source, utm_term, v, vp
)
SELECT create_time, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions, count(*) > 1 AS conflicting
FROM v GROUP BY create_time HAVING sum(n) > 1
