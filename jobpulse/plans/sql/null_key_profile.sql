-- Daily (UTC event date, null for rows without one) counts of missing keys and values.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN CAST(make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000) AS DATE) END AS event_date
  FROM log_tracking
)
SELECT event_date, count(*) AS rows,
       count(*) FILTER (WHERE job_id IS NULL) AS null_job,
       count(*) FILTER (WHERE publisher_id IS NULL) AS null_publisher,
       count(*) FILTER (WHERE campaign_id IS NULL) AS null_campaign,
       count(*) FILTER (WHERE group_id IS NULL) AS null_group,
       count(*) FILTER (WHERE custom_track IS NULL) AS null_action,
       count(*) FILTER (WHERE custom_track = 'click' AND bid IS NULL) AS null_click_bid,
       count(*) FILTER (WHERE ts IS NULL OR trim(ts) = '') AS missing_ts
FROM r GROUP BY event_date
