-- Clicks, conversions and distinct users per normalised utm source and event date.
WITH ev AS (
  SELECT DISTINCT * FROM log_tracking
  WHERE custom_track IN ('click', 'conversion') AND regexp_full_match(create_time, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
)
SELECT lower(regexp_replace(utm_source, '^\s+|\s+$', '', 'g')) AS source, CAST(make_timestamp(('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8))::BIGINT // 10 - 12219292800000000) AS DATE) AS event_date,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
       count(DISTINCT uid) AS users
FROM ev GROUP BY 1, 2
